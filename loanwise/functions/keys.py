"""The borrower key: a SHA-256 fingerprint of nine applicant attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanwise.schemas import KEY_ATTRIBUTES, KEY_SEPARATOR


def key_text(*cols: str) -> Column:
    """The text that is hashed: non-NULL attributes joined with ``||``.

    Values are used exactly as stored. Numbers are rendered by Spark's own cast to
    string, which writes the shortest text that reads back as the same double
    (``50000.0``) and switches to scientific notation from ten million (``1.25E7``).
    NULL attributes are skipped, so the text is never NULL.
    """
    cols = cols or KEY_ATTRIBUTES
    return F.concat_ws(KEY_SEPARATOR, *[F.col(c).cast("string") for c in cols])


def member_key(*cols: str) -> Column:
    """Lower-case hex SHA-256 of :func:`key_text`; never NULL."""
    return F.sha2(key_text(*cols), 256)
