"""Reusable DataFrame operators: grouping kernels, ranks, quantiles and audits."""

from caskflow.operators.aggregate import (PURCHASE_SIDE, purchase_sums, SALES_PURCHASE_KINDS,
                                          SALES_SIDE, Totals, align, drop_intermediates, grand_total,
                                          grand_totals, label_counts, materialize, share_of_total, sales_against_purchases, sales_sums,
                                          summarise, with_shares)
from caskflow.operators.quantiles import (exact_quantiles, exact_quantiles_by, median_of,
                                          medians_of)
from caskflow.operators.ranking import concentration, concentration_by, number_rows, rank_by, top_n

__all__ = [
    "align", "grand_total", "grand_totals", "Totals", "materialize", "drop_intermediates", "share_of_total",
    "label_counts", "sales_against_purchases",
    "summarise", "with_shares",
    "sales_sums", "purchase_sums", "SALES_SIDE", "PURCHASE_SIDE", "SALES_PURCHASE_KINDS",
    "exact_quantiles", "exact_quantiles_by", "median_of", "medians_of", "concentration", "concentration_by",
    "rank_by", "number_rows", "top_n",
]
