"""Entry point for `python -m tarebook` and for spark-submit."""

from tarebook.cli import main

if __name__ == "__main__":
    main()
