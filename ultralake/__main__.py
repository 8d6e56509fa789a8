"""Command-line entry point: `python -m ultralake --help`."""

from ultralake.cli import main

if __name__ == "__main__":
    main()
