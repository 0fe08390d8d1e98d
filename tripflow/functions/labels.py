"""Payment type codes decoded to the labels the Gold tables report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import columns as C

# Payment type code -> label; 0, NULL and any other code read as OTHER_LABEL.
PAYMENT_TYPE_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
OTHER_LABEL = "Other"


def payment_label(code: str = C.PAYMENT, labels: dict[int, str] | None = None) -> Column:
    labels = PAYMENT_TYPE_LABELS if labels is None else labels
    expr = None
    for value, label in labels.items():
        cond = F.col(code) == F.lit(value)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(OTHER_LABEL)
    return expr.otherwise(F.lit(OTHER_LABEL))
