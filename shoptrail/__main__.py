"""Entry point for ``python -m shoptrail``."""

from shoptrail.cli import main

main()
