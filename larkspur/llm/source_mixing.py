"""Mixing a corpus to target weights by iterative proportional fitting.

Tokens are counted in cells of source, language and topic. The cells' weights are then raked: scaled in turn so that
the sums over each source, each language and each topic meet their targets, until all three hold together. A
document is kept with a probability that follows from how its cell's raked weight compares with its present share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from larkspur.workspace import checkpoint_root

MARGINS = ("source", "lang", "topic")
#: How far each margin is levelled by default: its target shares follow the present ones to this power.
TEMPERATURES = {"source": 0.5, "lang": 0.7, "topic": 0.7}
BROADCAST_CELLS = 100_000


def topic_of(text: Column) -> Column:
    """A coarse topic from what a text mostly consists of: code, figures, links or addresses, license notices; else plain prose."""
    def share(characters: str) -> Column:
        rest = text
        for c in characters:  # much faster than one translation of all of them
            rest = F.replace(rest, F.lit(c), F.lit(""))
        return 1 - F.octet_length(rest) / F.octet_length(text)

    return (F.when(F.coalesce(text, F.lit("")) == "", "empty").when(share("{}[]();=<>|") > 0.04, "code").when(share("0123456789") > 0.04, "figures")
            .when(F.contains(text, F.lit("://")) | F.contains(text, F.lit("@")), "links").when(F.contains(text, F.lit("icense")), "notices").otherwise("prose"))


def count_words(text: Column) -> Column:
    """How many words stand between spaces, tabs and line breaks; runs of them count as one gap."""
    for gap in "\n\t\r":
        text = F.replace(text, F.lit(gap), F.lit(" "))
    text = F.trim(text)
    # marking every space and taking out marks that a space follows leaves one space of every run
    marked = F.replace(F.replace(text, F.lit(" "), F.lit(" \1")), F.lit("\1 "), F.lit(""))
    single = F.when(F.contains(text, F.lit("  ")), F.replace(marked, F.lit(" \1"), F.lit(" "))).otherwise(text)
    return F.when(text == "", 0).otherwise(F.octet_length(single) - F.octet_length(F.replace(single, F.lit(" "), F.lit(""))) + 1).cast("long")


def count_cells(documents: DataFrame) -> DataFrame:
    """Words in every cell of source, language and topic; null values form cells of their own."""
    return documents.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0")


def rake(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None, temperatures: dict[str, float] | None = None,
         tolerance: float = 1e-4, rounds: int = 40) -> DataFrame:
    """``cells`` with ``present``, the share of all tokens, and ``weight``, the raked share.

    For the margins that ``targets`` names it gives the wanted shares by value; values that it leaves out share what remains
    as they do at present. The other margins are levelled by their temperature. Each margin's targets are scaled to the sum of 1. Raking ends when
    no margin is off by more than ``tolerance``, or after ``rounds`` if the targets can't all hold at once.
    """
    checkpoint_root(cells.sparkSession)
    targets, temperatures = targets or {}, TEMPERATURES | (temperatures or {})
    cells = cells.checkpoint()  # the texts are read once
    total = cells.agg(F.sum("tokens")).first()[0]
    out = cells.withColumn("present", F.col("tokens") / F.lit(float(total or 1)))
    for m in MARGINS:
        here = F.sum("present").over(Window.partitionBy(m))
        if named := targets.get(m):
            known = F.create_map(*[F.lit(x) for pair in named.items() for x in (pair[0], float(pair[1]))])
            raw = F.coalesce(F.element_at(known, F.col(m)), max(0.0, 1 - sum(named.values())) * here)
        else:
            raw = F.pow(here, F.lit(temperatures[m]))
        out = out.withColumn(f"{m}_target", raw).withColumn(f"{m}_part", F.col("present") / here)
    out = out.checkpoint()
    scale = out.agg(*[F.sum(F.col(f"{m}_target") * F.col(f"{m}_part")) for m in MARGINS]).first()
    out = out.withColumns({f"{m}_target": F.col(f"{m}_target") / F.lit(scale[i] or 1.0) for i, m in enumerate(MARGINS)})
    out = out.withColumn("weight", F.col("present"))
    for _ in range(0, rounds, 4):
        for m in 4 * MARGINS:
            out = out.withColumn("weight", F.col("weight") * F.col(f"{m}_target") / F.sum("weight").over(Window.partitionBy(m)))
        out = out.checkpoint()
        if max(_furthest_off(out, m) for m in MARGINS) < tolerance:
            break
    return out.select(*MARGINS, "tokens", "present", "weight")


def _furthest_off(cells: DataFrame, margin: str) -> float:
    sums = cells.groupBy(margin).agg(F.abs(F.sum("weight") - F.first(f"{margin}_target")).alias("off"))
    return sums.agg(F.max("off")).first()[0] or 0.0


def mixing_probabilities(documents: DataFrame, share: float = 0.5, targets: dict[str, dict[str, float]] | None = None,
                         temperatures: dict[str, float] | None = None, seed: int = 17, text_col: str = "text") -> DataFrame:
    """``documents`` with ``topic``, ``n_tokens``, ``probability``, ``token_weight`` and ``kept``.

    Of all tokens about ``share`` is kept. A cell that should weigh more than at present is kept more often. Where that would need a probability above 1,
    all of it is kept and its ``token_weight`` rises above 1, so that weighted tokens still meet the targets. The draw depends on
    the document's id and text and the seed only. Documents without a word are in no cell and aren't kept. Columns with
    these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.withColumns({"topic": topic_of(F.col(text_col)), "n_tokens": count_words(text)})
    cells = rake(count_cells(rows), targets, temperatures).select(
        *[F.col(m).alias(f"__{m}") for m in MARGINS], (F.col("weight") / F.col("present")).alias("__ratio"))
    if cells.count() <= BROADCAST_CELLS:
        cells = F.broadcast(cells)
    same = [rows[m].eqNullSafe(cells[f"__{m}"]) for m in MARGINS]
    wanted = F.coalesce(F.col("__ratio"), F.lit(0.0)) * share
    draw = F.pmod(F.xxhash64("doc_id", text, F.lit(seed)), F.lit(1_000_003)) / 1_000_003.0
    out = rows.join(cells, same[0] & same[1] & same[2], "left").withColumn("probability", F.least(wanted, F.lit(1.0)))
    return out.withColumns({"token_weight": F.when(wanted > 0, F.greatest(wanted, F.lit(1.0))).otherwise(0.0),
                            "kept": draw < F.col("probability")}).drop("__ratio", *[f"__{m}" for m in MARGINS])
