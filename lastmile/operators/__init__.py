"""Reusable DataFrame operators that the reports are composed from."""

from lastmile.operators.filters import (
    fill_zero,
    filter_before,
    filter_equals,
    filter_in,
    filter_on_date,
    project_columns,
)
from lastmile.operators.aggregate import (
    column_totals,
    count_distinct,
    count_present,
    count_rows,
    count_where,
    pivot_wide,
    sum_by,
)
from lastmile.operators.grid import assign_slot, cross_grid, densify, slot_hours, slot_struct_array
from lastmile.operators.ranking import (
    argmax_per_group,
    order_by_domain,
    share_of_total,
    sort_by_measure,
    top_n_per_group,
)
from lastmile.operators.totals import append_grand_total, append_group_totals
from lastmile.operators.joins import left_enrich, outer_combine

__all__ = [
    "append_grand_total",
    "append_group_totals",
    "argmax_per_group",
    "assign_slot",
    "column_totals",
    "count_distinct",
    "count_present",
    "count_rows",
    "count_where",
    "cross_grid",
    "densify",
    "fill_zero",
    "filter_before",
    "filter_equals",
    "filter_in",
    "filter_on_date",
    "left_enrich",
    "order_by_domain",
    "outer_combine",
    "pivot_wide",
    "project_columns",
    "share_of_total",
    "slot_hours",
    "slot_struct_array",
    "sort_by_measure",
    "sum_by",
    "top_n_per_group",
]
