"""Judging web addresses by listed rules, and by association rules where no listed rule fits.

Addresses that a listed rule decides are the labelled examples. FP-growth finds the combinations of address parts
that go with a verdict often and reliably enough. Each such association is filed under its rarest part, so an
address is compared only with the associations that share that part.

Everything runs as built-in Spark expressions and joins. An address is cut into few parts that cover it whole, so the number of
combinations stays small however long an address is. Equal sets of parts are judged once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from approxframe.llm.columns import free_name

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_VERDICT = "verdict="


@dataclass(frozen=True)
class Rule:
    """A verdict on a host, its subdomains and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def listed_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest listed rule that fits, as a struct of its name and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def address_parts(url: Column, host: Column, path: Column) -> Column:
    """The parts of an address: its last three domains and first two folders each, the rest of host and path, and the names
    of its parameters. Numbers are written as ``#``, so that numbered pages are alike."""
    def numberless(text: Column) -> Column:
        return F.regexp_replace(text, "[0-9]+", "#")

    domains, folders = F.reverse(F.split(host, r"\.")), F.split(F.regexp_replace(path, "^/", ""), "/")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    parts = [F.concat(F.lit(f"domain{i}="), F.get(domains, F.lit(i))) for i in range(3)]
    parts += [F.concat(F.lit("host="), F.array_join(F.slice(domains, 4, 1 << 30), "."))]
    parts += [F.concat(F.lit(f"folder{i}="), numberless(F.get(folders, F.lit(i)))) for i in range(2)]
    parts += [F.concat(F.lit("path="), numberless(F.array_join(F.slice(folders, 3, 1 << 30), "/")))]
    parts += [F.concat(F.lit("query="), numberless(F.regexp_replace(query, "=[^&]*", "")))]
    return F.filter(F.array_compact(F.array(*parts)), lambda part: ~part.endswith("="))


def associations(labelled: DataFrame, parts: str, verdict: str, least_support: float, least_confidence: float,
                 least_examples: int = 1) -> DataFrame:
    """Association rules from address parts to a verdict: ``(rarest, parts, verdict, confidence, support)``.

    Only rules with at least the given share and number of all examples and the given confidence stay.
    """
    least_support = max(least_support, min(1.0, least_examples / max(labelled.count(), 1)))
    items = labelled.select(F.concat(parts, F.array(F.concat(F.lit(_VERDICT), verdict))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(items)
    rules = (model.associationRules.where(F.col("consequent")[0].startswith(_VERDICT))
             .select(F.array_sort("antecedent").alias("parts"), "confidence", "support",
                     F.substring(F.col("consequent")[0], len(_VERDICT) + 1, 1 << 30).alias("verdict")))
    often = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("part"), "freq")
    rarest = (rules.select("parts", F.explode("parts").alias("part")).distinct().join(often, "part")
              .groupBy("parts").agg(F.min(F.struct("freq", "part")).alias("least")))
    return rules.join(rarest, "parts").select(F.col("least.part").alias("rarest"), "parts", "verdict", "confidence", "support")


def judge_addresses(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow", least_support: float = 0.001,
                    least_confidence: float = 0.8, least_examples: int = 20) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The host stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, in lower case; the path ends
    before ``?`` or ``#``. Null and other texts have neither. ``rule`` is the longest listed rule that fits, else null. Then the
    verdict comes from the fitting association with the highest confidence, then support, then number of parts; an address
    without any gets ``default``. Rows are kept as they are, repeated ones too; columns with the new names are replaced.
    """
    host = F.translate(F.regexp_extract(F.col(url), _ADDRESS, 1), _UPPER, _LOWER)
    added = {"host": F.coalesce(host, F.lit("")), "path": F.coalesce(F.regexp_extract(F.col(url), _ADDRESS, 2), F.lit(""))}
    listed, parts, found = (free_name(pages, name) for name in ("listed", "parts", "found"))
    address = free_name(pages, "address")
    split = pages.withColumn(address, F.coalesce(F.col(url), F.lit(""))).withColumns(added)
    known = split.withColumns({listed: listed_rule(F.col("host"), F.col("path"), rules),
                               parts: address_parts(F.col(address), F.col("host"), F.col("path"))}).drop(address)
    learnt = associations(known.where(F.col(listed).isNotNull()).select(parts, F.col(f"{listed}.verdict").alias("verdict")),
                          parts, "verdict", least_support, least_confidence, least_examples)
    kinds = known.where(F.col(listed).isNull()).select(F.col(parts).alias("address")).distinct()
    fits = (kinds.select("address", F.explode("address").alias("rarest")).join(learnt, "rarest")
            .where(F.size(F.array_except("parts", "address")) == 0))
    rank = F.struct("confidence", "support", F.size("parts").alias("size"), "verdict")
    judged = fits.groupBy(F.col("address").alias(found)).agg(F.max(rank)["verdict"].alias(f"{found}_verdict"))
    verdict = F.coalesce(f"{listed}.verdict", f"{found}_verdict", F.lit(default))
    return (known.join(judged, (F.col(parts) == F.col(found)) & F.col(listed).isNull(), "left")
            .withColumns({"rule": F.col(f"{listed}.rule"), "verdict": verdict}).drop(listed, parts, found, f"{found}_verdict"))
