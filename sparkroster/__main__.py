"""Entry point for `python -m sparkroster` and for `spark-submit`."""

from sparkroster.cli import main

if __name__ == "__main__":
    main()
