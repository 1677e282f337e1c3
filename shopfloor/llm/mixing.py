"""Sample documents so that their tokens meet target shares by source, language and topic.

Token weights of all combinations are raked: scaled to one marginal after the
other until all agree (iterative proportional fitting). A document's chance to
be kept is then its combination's weight per token. Only built-in functions are
used, and only totals and deviations reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.relational import broadcast_if_bounded
from shopfloor.session import cut_lineage

BYTES_PER_TOKEN = 4
SWEEPS_PER_CHECK = 4
MOST_SWEEPS = 200

# Words in English, German, French and Spanish that tell what a text is about.
TOPICS = {
    "business": "market company price bank markt firma preis marché entreprise prix mercado empresa precio",
    "computing": "software computer code server rechner programm datei logiciel ordinateur fichier programa ordenador archivo",
    "health": "health doctor patient disease gesundheit arzt krankheit santé médecin maladie salud médico enfermedad",
    "law": "law court license contract gesetz gericht vertrag loi tribunal contrat ley licencia contrato",
    "politics": "government election president minister regierung wahl gouvernement élection président gobierno elección presidente",
    "science": "science research theory experiment forschung theorie wissenschaft recherche théorie expérience ciencia investigación teoría",
    "sport": "team player match season mannschaft spieler spiel équipe joueur saison equipo jugador partido",
}


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text by its size: one for each four bytes, rounded up; 0 for null."""
    return F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(0)).cast("long")


def topic(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """The topic of which a text has the most different words, or ``other`` if it has none of any.

    ``topics`` maps each name to its words, in lower case and separated by
    spaces. Of topics with equally many words the last by name is taken.
    """
    words = {name: F.array(*map(F.lit, listed.split())) for name, listed in topics.items()}
    known = F.array_distinct(F.concat(*words.values()))
    found = F.array_intersect(F.split(F.lower(text), r"[^\p{L}]+"), known)

    def best(present: Column) -> Column:
        return F.array_max(F.array(*[F.struct(F.size(F.array_intersect(present, w)).alias("n"), F.lit(name).alias("name")) for name, w in words.items()]))

    # The text is searched once, for the words of all topics; the few found are then told apart.
    winner = F.transform(F.array(found), best)[0]
    return F.when(winner["n"] > 0, winner["name"]).otherwise("other")


def tempered_shares(cells: DataFrame, dimensions: Iterable[str], power: float) -> dict[str, DataFrame]:
    """Target shares by dimension: marginals of the token totals of all combinations, each raised to ``power``.

    Below 1 this moves weight from large combinations to small ones. As all
    shares come from one table, some weights meet them together.
    """
    tempered = cells.withColumn("share", F.pow(F.col("tokens").cast("double"), F.lit(power)))
    total = tempered.agg(F.sum("share")).first()[0] or 1.0
    return {d: tempered.groupBy(F.col(d).alias("value")).agg((F.sum("share") / total).alias("share")) for d in dimensions}


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = 1e-3) -> DataFrame:
    """Add ``weight`` to the cells so that each marginal of it is within ``tolerance`` of its target share.

    ``cells`` has one row per combination with its ``tokens``; each target has
    ``value`` and ``share``. A value without a target, or with share 0, gets no
    weight. If the cells cannot meet all targets together, a ValueError says so.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return cells.withColumn("weight", F.lit(0.0))
    out = cells.withColumn("weight", F.col("tokens") / F.lit(total))
    for d, shares in targets.items():
        share = shares.select(F.col("value").alias("_value"), F.col("share").alias(f"_{d}"))
        out = out.join(share, F.col(d).eqNullSafe(F.col("_value")), "left").drop("_value").fillna(0.0, [f"_{d}"])
    out = cut_lineage(out)

    def marginal(d: str) -> Column:
        return F.sum("weight").over(Window.partitionBy(d))

    for _ in range(MOST_SWEEPS // SWEEPS_PER_CHECK):
        for _ in range(SWEEPS_PER_CHECK):
            for d in targets:
                out = out.withColumn("_sum", marginal(d))
                out = out.withColumn("weight", F.when(F.col("_sum") > 0, F.col("weight") * F.col(f"_{d}") / F.col("_sum")).otherwise(0.0))
        out = cut_lineage(out.drop("_sum"))
        off = [F.max(F.abs(F.col(f"_off_{d}"))) for d in targets]
        worst = out.withColumns({f"_off_{d}": marginal(d) - F.col(f"_{d}") for d in targets}).agg(F.greatest(*off, F.lit(0.0))).first()[0]
        if worst <= tolerance:
            return out.drop(*(f"_{d}" for d in targets))
    raise ValueError(f"the targets contradict each other on these documents: a marginal stays {worst:.3g} off")


def sample_to_shares(
    docs: DataFrame, dimensions: Mapping[str, Column], tokens: Column, key: str = "doc_id", power: float = 0.9, targets: Mapping[str, DataFrame] | None = None, seed: int = 0
) -> DataFrame:
    """Keep documents by calibrated probabilities; adds ``mix_tokens`` and ``mix_probability``.

    ``dimensions`` names an expression per marginal. Targets default to the
    shares that result when the tokens of each combination are raised to
    ``power``. Probabilities are as large as they can be without exceeding 1, so
    nothing is drawn twice and expected shares meet the targets. The draw depends on ``key`` and ``seed`` only: repeated rows
    are kept or left together. Null is a value like others; documents without
    tokens have no weight in any share and are left out.
    """
    names = {f"_mix_{d}": expression for d, expression in dimensions.items()}
    placed = docs.withColumns({**names, "mix_tokens": tokens})
    cells = cut_lineage(placed.groupBy(*names).agg(F.sum("mix_tokens").alias("tokens")).filter("tokens > 0"))
    goals = tempered_shares(cells, names, power) | {f"_mix_{d}": goal for d, goal in (targets or {}).items() if d in dimensions and goal is not None}
    weighted = rake(cells, goals).withColumn("_rate", F.col("weight") / F.col("tokens"))
    top = weighted.agg(F.max("_rate")).first()[0] or 1.0
    rates = weighted.select(*(F.col(d).alias(f"{d}_") for d in names), (F.col("_rate") / top).alias("mix_probability"))
    same = [F.col(d).eqNullSafe(F.col(f"{d}_")) for d in names]
    drawn = placed.join(broadcast_if_bounded(rates), same).drop(*names, *(f"{d}_" for d in names))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return drawn.filter((F.col("mix_tokens") > 0) & (draw < F.col("mix_probability")))
