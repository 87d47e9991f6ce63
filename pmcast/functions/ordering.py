"""A fixed-width ordering key for 'latest version wins' merges.

Hash aggregation needs fixed-width aggregation buffers; ordering versions
by ``struct(landed_at, record_id)`` would force sort-based aggregation on
the largest tables.  Packing both into one DECIMAL(38,0) keeps the same
order (landing time first, record id on ties) and lets ``max`` and
``max_by`` run as partial hash aggregates.  Ids are shifted by 2^63 so that
negative ids keep their order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"
_ID_SPAN = 10**20
_ID_SHIFT = 2**63


def _dec(n: int) -> Column:
    # Large integers travel as text; the cast is folded into a constant.
    return F.lit(str(n)).cast(_DEC)


def version_rank(landed_at: str, record_id: str) -> Column:
    """Orders rows by ``landed_at``, then ``record_id``; null when either is null."""
    micros = F.unix_micros(F.col(landed_at)).cast(_DEC)
    rid = F.col(record_id).cast(_DEC) + _dec(_ID_SHIFT)
    return (micros * _dec(_ID_SPAN) + rid).cast(_DEC)


def rank_landed_at(rank: Column) -> Column:
    """The landing time packed in a :func:`version_rank`."""
    return F.timestamp_micros(F.floor(rank / _dec(_ID_SPAN)).cast("long"))


def rank_record_id(rank: Column) -> Column:
    """The record id packed in a :func:`version_rank`."""
    return (F.pmod(rank, _dec(_ID_SPAN)) - _dec(_ID_SHIFT)).cast("long")
