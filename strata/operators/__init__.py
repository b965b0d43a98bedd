"""Reusable DataFrame operators."""

from strata.operators.dedup import keep_latest
from strata.operators.joins import lookup_join
from strata.operators.keys import dense_key
from strata.operators.measures import measure_by, top_n
from strata.operators.validity import close_validity

__all__ = ["close_validity", "dense_key", "keep_latest", "lookup_join", "measure_by", "top_n"]
