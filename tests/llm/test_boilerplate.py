import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from stayhouse.llm.boilerplate import (
    drop_boilerplate_lines,
    extract_host,
    compute_line_frequencies,
    extract_visible_text,
)
from stayhouse.session import configured
from tests.llm.support import collect_by_id, documents
from tests.support.tables import collect_sorted_tuples


def reference_remove_boilerplate(pages, ratio, min_pages):
    """Return {doc_id: text without boilerplate} for (doc_id, text, host) tuples."""
    pages_per_host = Counter(host for _, _, host in pages)
    pages_per_line = Counter(
        (host, line)
        for _, text, host in pages
        for line in {line.strip(" \t\r") for line in text.split("\n")}
    )

    def should_keep(host, line):
        count = pages_per_line[host, line.strip(" \t\r")]
        return (
            host is None
            or not line.strip(" \t\r")
            or count < min_pages
            or count / pages_per_host[host] <= ratio
        )

    return {
        doc_id: "\n".join(line for line in text.split("\n") if should_keep(host, line))
        for doc_id, text, host in pages
    }


def test_matches_reference_implementation(spark):
    rng = random.Random(8)
    lines = ["", " ", "Menu", " Menu\r", *(f"line {i}" for i in range(40))]
    weights = [1 / rank for rank in range(1, len(lines) + 1)]
    hosts = ["hot"] * 200 + ["small"] * 12 + ["tiny"] * 2 + [None] * 10
    pages = [
        (doc_id, "\n".join(rng.choices(lines, weights, k=rng.randrange(12))), host)
        for doc_id, host in enumerate(hosts)
    ]
    expected = reference_remove_boilerplate(pages, 0.1, 3)
    assert sum(expected[doc_id] != text for doc_id, text, _ in pages) > 100
    actual = collect_by_id(
        drop_boilerplate_lines(documents(spark, pages, host=pa.string()))
    )
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected


def test_line_counts_once_per_page_and_must_exceed_ratio(spark):
    pages = [
        *[(1, "menu\nhalf\nown\nown\nown", "a")] * 2,
        (2, "menu\n" * 100_000 + "half", "a"),
        (None, "menu", "a"),
        (4, None, "a"),
        (5, "menu", "b"),
    ]
    assert collect_sorted_tuples(
        drop_boilerplate_lines(
            documents(spark, pages, host=pa.string()), ratio=0.5, min_pages=2
        )
    ) == [
        (None, "a", "", 1, 1),
        (1, "a", "half\nown\nown\nown", 5, 1),
        (2, "a", "half", 100_001, 100_000),
        (4, "a", "", 0, 0),
        (5, "b", "menu", 1, 0),
    ]


def test_hot_host_does_not_skew_partitions_without_aqe_or_auto_broadcast(spark):
    pages_df = spark.range(400).selectExpr("id AS doc_id", "'hot' AS host")
    occurrences_df = spark.range(8000).selectExpr(
        "id % 400 AS doc_id",
        "'hot' AS host",
        "id div 4 AS line",
        "true AS first_on_page",
    )
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        frequencies = (
            compute_line_frequencies(pages_df, occurrences_df, 3)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert [row.share for row in frequencies] == [0.01] * 2000
    assert max(Counter(row.task for row in frequencies).values()) < 2000 / 3


def test_empty_input(spark):
    assert (
        drop_boilerplate_lines(documents(spark, [], host=pa.string())).collect() == []
    )


def test_extracts_host_and_visible_text(spark):
    expected_hosts = {
        "HTTPS://me@WWW.Example.org:8080/a?b": "www.example.org",
        "//[::1]/": "[::1]",
        "no address": None,
        None: None,
    }
    hosts_df = spark.range(1).select(
        *(extract_host(F.lit(url).cast("string")) for url in expected_hosts)
    )
    assert list(hosts_df.first()) == list(expected_hosts.values())
    html = '<!DOCTYPE html><script>t="</p>"</script><!-- <p>x -->'
    html += '<H1>A <b>b</b></H1><p class="c">1 < 2<br>&amp;lt;<style>open'
    assert (
        spark.range(1).select(extract_visible_text(F.lit(html))).first()[0]
        == "A b\n1 < 2\n&lt;"
    )
