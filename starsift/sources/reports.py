"""Plain-text reports, written in parallel as part files to be concatenated in filename order."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.sources import files
from starsift.sources.writers import write_lines

# Section headings of the itemset and clustering reports.
CANDIDATES_HEADING = "Candidates:"
FREQUENT_HEADING = "Frequent Itemsets:"
ROUNDS_HEADING = "The intermediate results:"
CLUSTERS_HEADING = "The clustering results:"


def format_quoted_ids(ids: Column | str) -> Column:
    """Format an array of ids as ``'a', 'b'``."""
    return F.concat(F.lit("'"), F.array_join(ids, "', '"), F.lit("'"))


def format_id_tuple(ids: Column | str) -> Column:
    """Format an array of ids as ``('a', 'b')``."""
    return F.concat(F.lit("("), format_quoted_ids(ids), F.lit(")"))


def write_itemset_report(
    candidates: DataFrame, frequent_itemsets: DataFrame, path: str
) -> None:
    """Write the candidate and frequent itemsets, each under its own heading."""
    n_nonempty_sections = _write_sections(
        {
            f"{CANDIDATES_HEADING}\n": candidates,
            f"\n\n{FREQUENT_HEADING}\n": frequent_itemsets,
        },
        path,
    )
    if n_nonempty_sections < 2:
        prefix = "\n" if n_nonempty_sections else CANDIDATES_HEADING
        footer = f"{prefix}\n{FREQUENT_HEADING}\n"
        files.write_text_file(
            frequent_itemsets.sparkSession, f"{path}/part-last.txt", footer
        )


def write_itemsets(itemsets: DataFrame, path: str) -> None:
    """Write one comma-separated line of sorted itemsets per size, separated by blank lines."""
    _write_sections({"": itemsets}, path)


def _write_sections(sections: dict[str, DataFrame], path: str) -> int:
    """Write each section's heading and itemsets, and return the number of non-empty sections.

    All itemsets of one size share a line, which can be too large for a single task. Each itemset is
    therefore written as its own record, prefixed with its separator or heading, and its closing
    parenthesis is used as the record terminator.
    """
    entries = reduce(
        DataFrame.unionByName,
        (
            itemsets.select(
                F.lit(index).alias("section"), F.size("items").alias("size"), "items"
            )
            for index, itemsets in enumerate(sections.values())
        ),
    )
    line_starts = entries.groupBy("section", "size").agg(F.min("items")).collect()
    headings, prefix = list(sections), F.lit(",")
    for section, size, first_itemset in line_starts:
        is_line_start = (F.col("section") == section) & (
            F.col("items") == F.lit(first_itemset)
        )
        prefix = F.when(
            is_line_start, "\n\n" if size > 1 else headings[section]
        ).otherwise(prefix)
    text = F.concat(prefix, F.lit("("), format_quoted_ids("items"))
    write_lines(
        entries, path, text, order_by=["section", "size", "items"], terminator=")"
    )
    return len({row.section for row in line_starts})


def write_betweenness_report(scores: DataFrame, path: str) -> None:
    """Write ``('src', 'dst'), score`` lines by descending score, without scientific notation."""
    decimal_string = F.col("betweenness").cast("decimal(38, 16)").cast("string")
    score = F.regexp_replace(decimal_string, r"(?<=\d)0+$", "")
    line = F.concat_ws(", ", format_id_tuple(F.array("src", "dst")), score)
    write_lines(scores, path, line, order_by=[F.desc("betweenness"), "src", "dst"])


def write_community_report(communities: DataFrame, path: str) -> None:
    """Write one ``'a', 'b'`` line per community, ordered by ``place``."""
    write_lines(communities, path, format_quoted_ids("members"), order_by=["place"])


def write_cluster_report(rounds: DataFrame, labels: DataFrame, path: str) -> None:
    """Write the main, side and retained set sizes per round, then ``id,cluster`` lines by id."""
    headings = rounds.sparkSession.sql(
        "SELECT * FROM VALUES (0, 0L, :rounds), (2, 0L, :clusters) AS heading(section, key, line)",
        args={"rounds": ROUNDS_HEADING, "clusters": f"\n{CLUSTERS_HEADING}"},
    )
    size_columns = ["main_points", "side_clusters", "side_points", "retained_points"]
    round_line = F.format_string("Round %d: %d,%d,%d,%d", "round_no", *size_columns)
    lines = headings.union(rounds.select(F.lit(1), "round_no", round_line)).union(
        labels.select(F.lit(3), "point_id", F.concat_ws(",", "point_id", "cluster"))
    )
    write_lines(lines, path, F.col("line"), order_by=["section", "key"])
