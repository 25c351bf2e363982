"""Pagination checks: follow the page tokens of logged fetches to verify that each fetch is complete."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.operators.skew import lookup_join
from rainshed.sources.storage import stage

# No page can point to the empty token, so it is a safe sentinel for the first page.
_START_TOKEN = ""
_LINK_KEYS = ["fetch_id", "token"]


def follow_page_tokens(pages: DataFrame, max_in_row_pages: int = 128) -> DataFrame:
    """Traverse each fetch's parsed pages and return its `status`, page and entry counts, and last page.

    Fetches of up to `max_in_row_pages` pages are traversed within a single row. Longer ones use
    pointer doubling (joins that double the stride on each iteration), so there is no length limit.
    """
    links = stage(_get_latest_links(pages), "page-links")
    page_counts = links.groupBy("fetch_id").count()
    long_fetches = page_counts.filter(F.col("count") > max_in_row_pages).select(
        "fetch_id"
    )
    if long_fetches.isEmpty():
        path = _traverse_in_row(links)
    else:
        short_links, long_links = (
            lookup_join(links, long_fetches, ["fetch_id"], how, "token")
            for how in ("anti", "semi")
        )
        path = _traverse_in_row(short_links).unionByName(
            _traverse_by_pointer_doubling(long_links)
        )

    traversals = (
        path.join(links, _LINK_KEYS)
        .groupBy("fetch_id")
        .agg(
            F.count("*").alias("n_pages"),
            F.sum("n_entries").alias("n_entries"),
            F.max_by(F.struct("page_id", "failed", "next_token"), "depth").alias(
                "last"
            ),
        )
        .withColumn("token", F.col("last.next_token"))
    )
    # If a traversal stops even though its next page is logged, that page was already visited (a cycle).
    outcomes = traversals.join(
        links.select(*_LINK_KEYS, F.lit(True).alias("next_is_logged")),
        _LINK_KEYS,
        "left",
    )
    status = (
        F.when(F.isnull("last"), "broken")
        .when(F.col("last.failed"), "failed")
        .when(F.isnull("token"), "complete")
        .when(F.col("next_is_logged"), "loop")
        .otherwise("broken")
    )
    return page_counts.join(outcomes, "fetch_id", "left").select(
        "fetch_id",
        status.alias("status"),
        F.zeroifnull("n_pages").alias("n_pages"),
        F.zeroifnull("n_entries").alias("n_entries"),
        F.col("last.page_id").alias("last_page_id"),
    )


def _get_latest_links(pages: DataFrame) -> DataFrame:
    """Return the latest page per fetch and token. An empty request token is mapped to null."""
    request_token = F.col("request_token")
    token = F.when(request_token.isNull(), _START_TOKEN).when(
        request_token != "", request_token
    )
    page = F.struct(
        "page_id",
        F.isnotnull("failure").alias("failed"),
        "next_token",
        F.zeroifnull(F.array_size("entries")).alias("n_entries"),
    )
    latest_pages = pages.groupBy("fetch_id", token.alias("token")).agg(
        F.max(page).alias("page")
    )
    return latest_pages.select(*_LINK_KEYS, "page.*")


def _traverse_in_row(links: DataFrame) -> DataFrame:
    def append_next_token(path: Column, _: Column) -> Column:
        next_token = F.try_element_at("onward", F.element_at(path, -1))
        return F.when(
            ~F.array_contains(path, next_token), F.array_append(path, next_token)
        ).otherwise(path)

    fetches = (
        links.filter(F.isnotnull("token"))
        .groupBy("fetch_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("token", "next_token"))).alias(
                "onward"
            )
        )
    )
    path = F.aggregate(
        F.map_keys("onward"),
        F.lit([_START_TOKEN]).cast("array<string>"),
        append_next_token,
    )
    return fetches.select("fetch_id", F.posexplode(path).alias("depth", "token"))


def _traverse_by_pointer_doubling(links: DataFrame) -> DataFrame:
    """Return the token and depth of every page reachable from the first page of its fetch.

    Loop invariant: `jumps` maps each page to the one `stride` steps ahead, and `path` holds the
    first `stride` pages.
    """
    jumps = links.filter(F.isnotnull("next_token")).select(*_LINK_KEYS, "next_token")
    path = links.filter(F.col("token") == _START_TOKEN).select(
        *_LINK_KEYS, F.lit(0).cast("bigint").alias("depth")
    )
    stride = 1
    while True:
        next_pages = path.join(jumps, _LINK_KEYS).select(
            "fetch_id",
            F.col("next_token").alias("token"),
            (F.col("depth") + stride).alias("depth"),
        )
        path = stage(
            path.unionByName(next_pages)
            .groupBy(*_LINK_KEYS)
            .agg(F.min("depth").alias("depth")),
            "path",
        )
        stride *= 2
        if path.filter(F.col("depth") == stride - 1).isEmpty():
            return path
        first_hops = jumps.select(
            "fetch_id",
            F.col("token").alias("origin"),
            F.col("next_token").alias("token"),
        )
        doubled_jumps = first_hops.join(jumps, _LINK_KEYS).select(
            "fetch_id", F.col("origin").alias("token"), "next_token"
        )
        jumps = stage(doubled_jumps, "jumps")
