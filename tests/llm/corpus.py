"""Helpers for building small synthetic test corpora."""

import random

# Column names that the operators use internally and that may also appear in a caller's DataFrame.
CONFLICTING_COLUMN_NAMES = (
    "id key row count hash start size anchor digest root node sketch kept score toxic payload"
    " host path offset times a.b"
).split()

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a cached DataFrame in up to three partitions, adding a column per conflicting name."""
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(3)
        .selectExpr("*", *extra_columns)
        .cache()
    )


def generate_text(seed, num_words):
    """Generate text from random words that rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéghiklmnop", k=6)) for _ in range(num_words)
    )


def to_sorted_tuples(rows):
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its component, using label propagation."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
