"""Row-level functions, implemented as SQL expression builders or Arrow UDFs.

Logic that Spark can compile is returned as a SQL expression string for `selectExpr`, `where` and `F.expr`.
Per-vertex logic uses Arrow UDFs that return a Column and process a whole batch with numpy,
because Spark interprets array lambdas element by element. Both take column names or SQL expressions.

Geometries are represented as plain nested types:

    point     struct<x, y>
    line      array<point>
    polygons  array<array<line>>, each polygon a shell followed by its holes
    box       struct<min_x, min_y, max_x, max_y>
"""
