"""CLI entry point for `python -m voxelgrove` and `spark-submit`."""

from voxelgrove.cli import main

if __name__ == "__main__":
    main()
