"""The script to hand to spark-submit; see ``hamsift/__main__.py`` for its arguments."""

from hamsift.__main__ import main

if __name__ == "__main__":
    main()
