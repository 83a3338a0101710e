"""Entry point for running the CLI with `python -m tillmark` or `spark-submit`."""

from tillmark.cli import main

if __name__ == "__main__":
    main()
