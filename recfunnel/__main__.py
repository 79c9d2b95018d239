"""Entry point: run ``python -m recfunnel <job> ...`` or pass this file to ``spark-submit``."""

from recfunnel.cli import main

if __name__ == "__main__":
    main()
