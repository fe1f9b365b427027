"""Small Markov chains in array columns. ``chances[i][j]`` is the i-to-j transition probability."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    transform,
    try_divide,
    when,
    zip_with,
)


def total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def transition_probabilities(counts: Column) -> Column:
    """Normalize transition counts to probabilities. States with no transitions are absorbing."""

    def normalize_row(row: Column, state: Column) -> Column:
        return transform(
            row,
            lambda count, to_state: coalesce(
                try_divide(count, total(row)), (to_state == state).cast("double")
            ),
        )

    return transform(counts, normalize_row)


def apply_transition(amounts: Column, chances: Column) -> Column:
    """Return the amount in each state after one transition step."""

    def sum_inflows(_: Column, state: Column) -> Column:
        return total(
            zip_with(amounts, chances, lambda amount, row: amount * row[state])
        )

    return transform(amounts, sum_inflows)


def bypass(chances: Column, state: Column) -> Column:
    """Eliminate ``state`` by redistributing its incoming probability over its outgoing transitions.

    Once all transient states are eliminated, each row holds the exact absorption probabilities.
    No subtraction is used, so unreachable outcomes stay exactly 0. If ``state`` is absorbing, the
    matrix is returned unchanged.
    """

    def zero_out_state(row: Column) -> Column:
        return transform(
            row, lambda prob, to_state: when(to_state != state, prob).otherwise(0.0)
        )

    exit_probs = zero_out_state(chances[state])

    def redistribute_row(row: Column) -> Column:
        scale = row[state] / total(exit_probs)
        return zip_with(
            zero_out_state(row),
            exit_probs,
            lambda prob, exit_prob: prob + scale * exit_prob,
        )

    return when(total(exit_probs) > 0, transform(chances, redistribute_row)).otherwise(
        chances
    )
