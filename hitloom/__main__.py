"""Entry point for ``python -m hitloom``."""

from hitloom.cli import main

main()
