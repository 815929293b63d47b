"""Generic DataFrame operators the basketball models are composed of."""

from courtside.operators.columns import (
    drop_columns,
    widen_integers,
    widen_non_id,
)
from courtside.operators.ordering import (
    desc_nulls_last_order,
    newest_per_key,
    paginate,
    sorted_choices,
    top_k,
)
from courtside.operators.reshape import labelled_unpivot, lookup_by_name

__all__ = [
    "desc_nulls_last_order",
    "drop_columns",
    "labelled_unpivot",
    "lookup_by_name",
    "newest_per_key",
    "paginate",
    "sorted_choices",
    "top_k",
    "widen_integers",
    "widen_non_id",
]
