"""Tests for splitting Arrow batches into chunks before calling a kernel."""

import numpy as np

from placeloom.functions.arrays import sizes, make_struct_array, vectorized
from placeloom.schemas import LONG, columns


def test_large_batch_is_chunked_regardless_of_which_argument_is_large(spark):
    @vectorized(columns(number=LONG, n_items=LONG, n_rows=LONG, n_bytes=LONG))
    def get_chunk_stats(numbers, lists):
        n_rows, n_bytes = (np.full(len(lists), n) for n in (len(lists), lists.nbytes))
        return make_struct_array(
            number=numbers, n_items=sizes(lists), n_rows=n_rows, n_bytes=n_bytes
        )

    df = spark.range(0, 2000, 1, 1).selectExpr(
        "id", "IF(id = 700, 300000, INT(id)) AS n"
    )
    stats = (
        df.withColumn("seen", get_chunk_stats("id", "array_repeat(id, n)"))
        .select("id", "n", "seen.*")
        .collect()
    )
    assert len(stats) == 2000 and all(
        (row.number, row.n_items) == (row.id, row.n) for row in stats
    )
    assert [(row.id, row.n_rows) for row in stats if row.n_bytes > 1 << 20] == [
        (700, 1)
    ]
