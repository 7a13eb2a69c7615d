"""Chosen-path trees over MinHash signatures (Christiani, Pagh and Sivertsen, ICDE 2018).

Each tree node samples random signature positions, ``1 / threshold`` of them on average, and assigns
each of its documents to one child per sampled position, keyed by the document's signature value there.
Two documents at the similarity threshold therefore share one child on average, while less similar
documents are separated quickly.
"""

import math
from itertools import accumulate, count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, lit, pmod, sequence, xxhash64

from ledgerloom.llm.shingles import SIGNATURE_SIZE

# Number of tree levels between node size checks.
LEVELS_PER_PASS = 4
# One pass splits documents that share up to a third of their shingles into at least this many groups.
_PARTS_PER_PASS = 64
_MIN_PASSES = 3
# Fraction of the false-negative budget allotted to prefiltering by signature before comparing sets.
_SCREENING_MISS_FRACTION = 0.001


def expand_to_child_nodes(df: DataFrame, threshold_pct: int) -> DataFrame:
    """Explode each row with a ``node`` and a ``signature`` into its descendant nodes one pass deeper."""
    node = col("node")
    num_choices = floor(
        (100 + pmod(xxhash64(node), lit(threshold_pct))) / threshold_pct
    ).cast("int")
    position = pmod(xxhash64(node, "choice"), lit(SIGNATURE_SIZE)).cast("int")
    for _ in range(LEVELS_PER_PASS):
        exploded_df = df.withColumn("choice", explode(sequence(lit(1), num_choices)))
        df = exploded_df.withColumn(
            "node", xxhash64(node, "choice", col("signature")[position])
        ).drop("choice")
    return df.drop("signature")


def min_signature_matches(threshold_pct: int, recall: float) -> int:
    """Return the number of matching signature values that a pair at the threshold reaches with high probability."""
    max_miss_rate = (1 - recall) * _SCREENING_MISS_FRACTION
    return sum(
        prob <= max_miss_rate
        for prob in accumulate(_match_count_probabilities(threshold_pct))
    )


def passes_needed(num_documents: int) -> int:
    """Return the maximum tree depth in passes, enough to keep nodes small even if all documents share a passage."""
    return max(_MIN_PASSES, math.ceil(math.log(max(num_documents, 1), _PARTS_PER_PASS)))


def trees_needed(threshold_pct: int, recall: float, passes: int = _MIN_PASSES) -> int:
    """Return the tree count at which a pair at the threshold shares a max-depth node with probability ``recall``.

    Most pairs share a much shallower leaf, so their miss rate is far lower.
    """
    miss_probs = [
        1 - _survival_probability(k / SIGNATURE_SIZE, threshold_pct, passes)
        for k in range(SIGNATURE_SIZE + 1)
    ]
    cases = list(zip(_match_count_probabilities(threshold_pct), miss_probs))
    max_miss_rate = (1 - recall) * (1 - _SCREENING_MISS_FRACTION)
    return next(
        n
        for n in count(1)
        if sum(prob * miss_prob**n for prob, miss_prob in cases) <= max_miss_rate
    )


def _match_count_probabilities(threshold_pct: int) -> list[float]:
    p, n = threshold_pct / 100, SIGNATURE_SIZE
    return [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]


def _survival_probability(agreement: float, threshold_pct: int, passes: int) -> float:
    min_choices, extra_choice_prob = divmod(100 / threshold_pct, 1)
    survival_prob = 1.0
    for _ in range(LEVELS_PER_PASS * passes):
        branch_prob = agreement * survival_prob
        survival_prob = 1 - (1 - branch_prob) ** min_choices * (
            1 - extra_choice_prob * branch_prob
        )
    return survival_prob
