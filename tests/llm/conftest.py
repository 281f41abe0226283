"""Lets the corpus tests share their helper module."""

import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parent))
