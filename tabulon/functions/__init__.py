"""Column expressions: everything here maps Column -> Column and runs inside the JVM."""

from tabulon.functions.columns import (
    age_band,
    argmax,
    array_sum,
    logsumexp,
    missing_to_null,
    round_half_even,
    seasonal_term,
    seeded_uniform,
    softmax,
)
