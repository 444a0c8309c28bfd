"""Which versions of a package can be had: bounds on dependencies, and what they leave installable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecoscope.functions.versions import in_range, version_key
from ecoscope.operators.registry import RUNTIME_NAME, keyed_rules, latest_version, valid_snapshot, within
from ecoscope.session import cut_lineage

# Steps from dependencies to dependents that one job takes before its result is written.
HOPS = 3
# Configurations judged together, one bit each.
CONFIGURATIONS_PER_PASS = 60


def _needs(rows: DataFrame) -> DataFrame:
    """Package versions with ``key``, ``deps`` and ``rules`` -> one row per dependency, with the bounds set on it.

    ``bounds`` has the allowed intervals of each rule that names the dependency and covers the version.
    """
    covering = F.filter(F.coalesce("deps", F.array()), lambda d: in_range(F.col("key"), version_key(d["lo"]), version_key(d["hi"])))
    names = F.array_distinct(F.flatten(F.transform(covering, lambda d: F.coalesce(d["names"], F.array().cast("array<string>")))))
    each = rows.withColumn("dependency", F.explode(names)).where(F.col("dependency").isNotNull() & (F.col("dependency") != RUNTIME_NAME))
    return each.withColumn("bounds", _bounds(F.col("dependency"))).drop("deps", "rules")


def _bounds(target: Column) -> Column:
    applying = F.filter("rules", lambda r: (r["target"] == target) & in_range(F.col("key"), r["lo"], r["hi"]))
    return F.array_distinct(F.transform(applying, lambda r: r["allowed"]))


def _versions(snapshot: DataFrame) -> DataFrame:
    """(package, version, key): all distinct versions by name; packages that share a name count as one."""
    rows = valid_snapshot(snapshot).select("package", F.explode("versions.version").alias("version")).distinct()
    return rows.withColumn("key", version_key(F.col("version")))


def held_back_dependencies(snapshot: DataFrame) -> DataFrame:
    """Dependencies of the latest versions whose own latest version some bound keeps out, and the newest allowed one.

    Only dependencies with a bound are looked up, so names that most packages depend on without one cost nothing.
    """
    latest = latest_version(snapshot).withColumn("rules", keyed_rules())
    needs = _needs(latest.select("uuid", "package", "version", "key", "deps", "rules")).where(F.size("bounds") > 0)
    known = _versions(snapshot).groupBy(F.col("package").alias("dependency"))
    known = known.agg(F.sort_array(F.collect_list(F.struct("key", "version")), asc=False).alias("known"))
    rows = needs.join(known, "dependency").withColumn("latest", F.col("known")[0])
    allowed = F.filter("known", lambda v: within(F.col("bounds"), v["key"]))
    return rows.where(~within(F.col("bounds"), F.col("latest.key"))).select(
        "uuid", "package", "version", "dependency", F.col("latest.version").alias("latest"),
        F.get(allowed, F.lit(0))["version"].alias("newest_allowed"),
    )


def installable_packages(snapshot: DataFrame, configs: list[dict], bundled: DataFrame) -> DataFrame:
    """Per registry row and configuration, how many of its versions can be installed with all that they need.

    ``configs`` are chosen configurations; those whose runtime version is no version are left out, and
    ``bundled`` lists the libraries of each runtime version. The usable versions are the largest set in
    which each allows the runtime and has, for every dependency, a bundled library or a usable version
    within its bounds. So all versions start as usable, and each step takes away those with an unmet
    need; a cycle alone excludes nothing. All configurations are judged at once, as bits of a number.
    """
    parts = [configs[i : i + CONFIGURATIONS_PER_PASS] for i in range(0, len(configs), CONFIGURATIONS_PER_PASS)] or [[]]
    results = [_installable(snapshot, part, bundled) for part in parts]
    for more in results[1:]:
        results[0] = results[0].unionByName(more)
    return results[0]


def _installable(snapshot: DataFrame, configs: list[dict], bundled: DataFrame) -> DataFrame:
    frame = snapshot.sparkSession.createDataFrame(
        [(c["configuration"], c["runtime_version"], 1 << i) for i, c in enumerate(configs)], "configuration string, runtime_version string, bit bigint"
    )
    frame = frame.withColumn("runtime", version_key(F.col("runtime_version"))).where("runtime is not null")
    runtimes = frame.select("runtime", "bit").collect()

    rows = valid_snapshot(snapshot).select("uuid", "package", "deps", keyed_rules().alias("rules"), F.explode(F.array_distinct("versions.version")).alias("version"))
    rows = rows.withColumn("key", version_key(F.col("version"))).where("key is not null")
    allowed = [F.when(within(_bounds(F.lit(RUNTIME_NAME)), F.lit(r["runtime"])), F.lit(r["bit"])).otherwise(0) for r in runtimes]
    start = cut_lineage(rows.select("uuid", "package", "version", "key", sum(allowed, F.lit(0)).cast("long").alias("usable")))

    # Versions that bound a dependency alike have the same need, so its candidates are looked up once.
    needs = _needs(rows).withColumn("need", F.sha2(F.to_json(F.struct("dependency", "bounds")), 256))
    needs = cut_lineage(needs.select("uuid", "version", "need", "dependency", "bounds"))
    distinct = needs.groupBy("need").agg(F.first("dependency").alias("dependency"), F.first("bounds").alias("bounds"))
    library = bundled.join(frame, "runtime_version").groupBy(F.col("package").alias("dependency")).agg(F.bit_or("bit").alias("bundled"))
    met = distinct.join(library, "dependency", "left").select("need", F.coalesce("bundled", F.lit(0)).alias("bundled"))
    met = cut_lineage(met)
    candidates = distinct.join(start.select(F.col("package").alias("dependency"), "uuid", "version", "key"), "dependency")
    candidates = cut_lineage(candidates.where(within(F.col("bounds"), F.col("key"))).select("need", "uuid", "version"))
    needs = needs.select("uuid", "version", "need")

    usable, known, total = start.select("uuid", "version", "usable"), None, -1
    while total != known:
        for _ in range(HOPS):
            found = candidates.join(usable, ["uuid", "version"]).groupBy("need").agg(F.bit_or("usable").alias("found"))
            offer = met.join(found, "need", "left").select("need", F.col("bundled").bitwiseOR(F.coalesce("found", F.lit(0))).alias("offer"))
            offers = needs.join(offer, "need").groupBy("uuid", "version").agg(F.bit_and("offer").alias("offer"))
            usable = start.join(offers, ["uuid", "version"], "left").select(
                "uuid", "version", F.col("usable").bitwiseAND(F.coalesce("offer", F.lit(-1).cast("long"))).alias("usable")
            )
        usable = cut_lineage(usable)
        known, total = total, usable.agg(F.sum(F.bit_count("usable"))).first()[0] or 0

    latest = latest_version(snapshot).select("uuid", "version", F.lit(True).alias("latest"))
    judged = usable.join(latest, ["uuid", "version"], "left").groupBy("uuid")
    judged = judged.agg(F.collect_list("usable").alias("usable"), F.max(F.when(F.col("latest"), F.col("usable"))).alias("latest"))
    n = F.size(F.array_distinct("versions.version")).cast("long")
    every = valid_snapshot(snapshot).select("uuid", "package", n.alias("n_versions")).join(judged, "uuid", "left")
    bits = F.array(*[F.struct(F.lit(c["configuration"]).alias("configuration"), F.lit(1 << i).cast("long").alias("bit")) for i, c in enumerate(configs) if 1 << i in {r["bit"] for r in runtimes}])
    if not runtimes:
        bits = F.array().cast("array<struct<configuration:string,bit:bigint>>")
    on = lambda mask: mask.bitwiseAND(F.col("c.bit")) != 0
    return every.withColumn("c", F.explode(bits)).select(
        "c.configuration", "uuid", "package", "n_versions",
        F.size(F.filter(F.coalesce("usable", F.array().cast("array<bigint>")), on)).cast("long").alias("n_usable"),
        F.when(F.col("n_versions") > 0, F.coalesce(on(F.col("latest")), F.lit(False))).alias("latest_usable"),
    )
