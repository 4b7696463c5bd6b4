"""Operators that clean, filter and tokenise text corpora at scale.

Functions that run on executors are sent by value, so workers need no installed copy
of this package; they need numpy, pyarrow, xxhash and regex.
"""

from packledger.session import ship_by_value

ship_by_value(__name__)
