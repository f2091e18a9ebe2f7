"""Tests that matching scales linearly with many near-duplicate listings. Names are synthetic."""

from shelfline.plans.matching.similar import cluster_listings, pair_listings

FAMILY_SIZE = 30_000


def make_near_duplicates(spark, shop_expr):
    """Build listings that have four tokens in common and one unique token each."""
    unique_token_expr = "translate(id, '0123456789', 'qrstuvwyzk')"
    return spark.range(FAMILY_SIZE).selectExpr(
        "string(id) AS code",
        f"{shop_expr} AS shop",
        f"'bia co bac amber hill j' || {unique_token_expr} AS normalized_name",
        "if(id % 2 = 0, '33cl', '330ml') AS capacity",
        "'1' AS packing",
    )


def test_near_duplicates_are_paired_only_across_shops(spark):
    pairs_df = pair_listings(
        make_near_duplicates(spark, "if(id = 0, 'small', 'large')")
    )
    summary_df = pairs_df.groupBy("code_a", "shop_a", "shop_b", "similarity").count()
    assert summary_df.collect() == [("0", "small", "large", 4 / 6, FAMILY_SIZE - 1)]


def test_cross_shop_near_duplicates_form_one_cluster_without_enumerating_pairs(spark):
    clusters_df = cluster_listings(make_near_duplicates(spark, "string(id % 3)"))
    summary_df = clusters_df.groupBy("cluster_id", "cluster_size", "shop_count").count()
    assert summary_df.collect() == [("0", FAMILY_SIZE, 3, FAMILY_SIZE)]
