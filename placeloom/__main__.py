"""CLI entry point: run `python -m placeloom`, or pass this file to `spark-submit`."""

from placeloom.cli import main

if __name__ == "__main__":
    main()
