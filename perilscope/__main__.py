"""Entry point for `python -m perilscope`."""

from perilscope.cli import main

main()
