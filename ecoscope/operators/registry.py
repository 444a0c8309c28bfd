"""Registry operators: flattening, version order, latest versions and compatibility.

Per-package work (latest version, which dependency and compatibility ranges
cover it) is done on the package's own row with array functions, so it needs
no shuffle. Configurations are a small chosen list; they enter as a literal
array whose size is checked, and each package row expands to at most one row
per configuration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from ecoscope.functions.versions import in_range, parse_version, version_key

RUNTIME_NAME = "corert"
DEFAULT_CONFIGURATIONS = ("stable", "candidate")
# A chosen configuration list larger than this is refused rather than inlined into plans.
MAX_CONFIGURATIONS = 10_000

CONFIG_FIELDS = [
    "configuration", "pos", "runtime_version", "runtime_is_local", "triplet", "registry", "buildflags",
    "buildcommands", "compiled", "trace", "goal", "time_limit", "compile_time_limit", "log_limit",
]


def chosen_configs(configs: DataFrame, names=DEFAULT_CONFIGURATIONS) -> list[dict]:
    """The chosen configuration rows, checked for repeated names and bounded in number."""
    rows = configs.where(F.col("configuration").isin(list(names))) if names is not None else configs
    picked = rows.select(*CONFIG_FIELDS).limit(MAX_CONFIGURATIONS + 1).collect()
    if len(picked) > MAX_CONFIGURATIONS:
        raise ValueError(f"more than {MAX_CONFIGURATIONS} configurations chosen")
    seen = [r["configuration"] for r in picked]
    repeated = sorted({n for n in seen if seen.count(n) > 1})
    if repeated:
        raise ValueError(f"configuration names are not distinct: {repeated}")
    return [r.asDict() for r in picked]


def config_array(spark: SparkSession, rows: list[dict]) -> Column:
    """A literal array of config structs, with runtime version keys, to expand package rows by."""
    if not rows:
        return F.array().cast(
            "array<struct<configuration:string,pos:int,runtime_version:string,compiled:boolean,trace:string,"
            "goal:string,time_limit:double,log_limit:bigint,registry:string,rt_key:string>>"
        )
    items = []
    for r in rows:
        items.append(
            F.struct(
                F.lit(r["configuration"]).cast("string").alias("configuration"),
                F.lit(r["pos"]).cast("int").alias("pos"),
                F.lit(r["runtime_version"]).cast("string").alias("runtime_version"),
                F.lit(r["compiled"]).cast("boolean").alias("compiled"),
                F.lit(r["trace"]).cast("string").alias("trace"),
                F.lit(r["goal"]).cast("string").alias("goal"),
                F.lit(r["time_limit"]).cast("double").alias("time_limit"),
                F.lit(r["log_limit"]).cast("bigint").alias("log_limit"),
                F.lit(r["registry"]).cast("string").alias("registry"),
                version_key(F.lit(r["runtime_version"]).cast("string")).alias("rt_key"),
            )
        )
    return F.array(*items)


def valid_snapshot(snapshot: DataFrame) -> DataFrame:
    return snapshot.where(F.col("uuid").isNotNull() & F.col("package").isNotNull() & F.col("versions").isNotNull())


def rejected_snapshot(snapshot: DataFrame) -> DataFrame:
    return snapshot.where(F.col("uuid").isNull() | F.col("package").isNull() | F.col("versions").isNull())


def flatten_versions(snapshot: DataFrame) -> DataFrame:
    """(uuid, registry, package, version, tree_sha1, slug5, slug4): one row per distinct (uuid, version).

    A version listed twice keeps its first listing.
    """
    v = valid_snapshot(snapshot).select("uuid", "registry", "package", F.posexplode("versions").alias("pos", "v"))
    first = v.groupBy("uuid", F.col("v.version").alias("version")).agg(
        F.min(F.struct("pos", "registry", "package", "v")).alias("f")
    )
    return first.select(
        "uuid", F.col("f.registry").alias("registry"), F.col("f.package").alias("package"), "version",
        F.col("f.v.tree_sha1").alias("tree_sha1"), F.col("f.v.slug5").alias("slug5"), F.col("f.v.slug4").alias("slug4"),
    )


def flatten_deps(snapshot: DataFrame) -> DataFrame:
    """(uuid, range_no, lo, hi, dependency): one row per distinct name per dependency range."""
    d = valid_snapshot(snapshot).select("uuid", F.posexplode("deps").alias("pos", "d"))
    return (
        d.select(
            "uuid", (F.col("pos") + 1).alias("range_no"), F.col("d.lo").alias("lo"), F.col("d.hi").alias("hi"),
            F.explode(F.array_distinct("d.names")).alias("dependency"),
        )
    )


def flatten_compat(snapshot: DataFrame) -> DataFrame:
    """(uuid, rule, lo, hi, target, allowed_lo, allowed_hi): one row per allowed interval of a rule.

    A rule with no allowed interval keeps one row with NULL interval bounds.
    """
    c = valid_snapshot(snapshot).select("uuid", F.posexplode("compat").alias("pos", "c"))
    return c.select(
        "uuid", (F.col("pos") + 1).cast("int").alias("rule"), F.col("c.lo").alias("lo"), F.col("c.hi").alias("hi"),
        F.col("c.target").alias("target"), F.explode_outer("c.allowed").alias("a"),
    ).select("uuid", "rule", "lo", "hi", "target", F.col("a.lo").alias("allowed_lo"), F.col("a.hi").alias("allowed_hi"))


def raw_versions(snapshot: DataFrame, configs: DataFrame) -> DataFrame:
    """Every raw version string of the registry and the configurations' runtime versions."""
    reg = snapshot.select(F.explode("versions.version").alias("raw"))
    rt = configs.select(F.col("runtime_version").alias("raw"))
    return reg.unionByName(rt).where(F.col("raw").isNotNull()).distinct()


def latest_version(snapshot: DataFrame) -> DataFrame:
    """Highest version of every package row with versions, plus the range data of that row.

    Columns: uuid, registry, package, version, tree_sha1, key, deps, compat.
    """
    keyed = F.transform(
        "versions",
        lambda v: F.named_struct(
            F.lit("key"), version_key(v["version"]), F.lit("version"), v["version"], F.lit("tree_sha1"), v["tree_sha1"]
        ),
    )
    best = F.array_max(keyed)
    return (
        valid_snapshot(snapshot)
        .where(F.size("versions") > 0)
        .select("uuid", "registry", "package", best.alias("b"), "deps", "compat")
        .select(
            "uuid", "registry", "package", F.col("b.version").alias("version"), F.col("b.tree_sha1").alias("tree_sha1"),
            F.col("b.key").alias("key"), "deps", "compat",
        )
    )


def keyed_rules() -> Column:
    """A package row's compat rules with the keys of their bounds."""
    return F.transform(
        F.coalesce(F.col("compat"), F.array()),
        lambda r: F.named_struct(
            F.lit("target"), r["target"],
            F.lit("lo"), version_key(r["lo"]),
            F.lit("hi"), version_key(r["hi"]),
            F.lit("allowed"),
            F.transform(
                F.coalesce(r["allowed"], F.array()),
                lambda a: F.named_struct(F.lit("lo"), version_key(a["lo"]), F.lit("hi"), version_key(a["hi"])),
            ),
        ),
    )


def _applying_rules(latest: DataFrame, runtime: str = RUNTIME_NAME) -> Column:
    """The runtime compat rules whose range covers the latest version, with keyed bounds."""
    return F.filter(keyed_rules(), lambda r: (r["target"] == runtime) & in_range(F.col("key"), r["lo"], r["hi"]))


def within(bounds: Column, key: Column) -> Column:
    """``key`` lies in some interval of each of ``bounds``, an array of arrays of intervals."""
    return F.forall(bounds, lambda b: F.exists(b, lambda a: F.coalesce(in_range(key, a["lo"], a["hi"]), F.lit(False))))


def _allows(rules: Column, rt_key: Column) -> Column:
    """Every rule has an allowed interval holding the runtime key; an unparsed runtime is allowed."""
    blocked = F.exists(rules, lambda r: ~F.exists(r["allowed"], lambda a: in_range(rt_key, a["lo"], a["hi"])))
    return rt_key.isNull() | ~blocked


def compatible_packages(latest: DataFrame, configs: Column, runtime: str = RUNTIME_NAME) -> DataFrame:
    """(configuration, package, uuid, version) kept for each chosen configuration.

    A package is dropped for a configuration if some runtime rule covering its
    latest version allows no interval holding that configuration's runtime
    version. There is no fallback to older versions.
    """
    rules = _applying_rules(latest, runtime)
    staged = latest.select("package", "uuid", "version", rules.alias("rules"), F.explode(configs).alias("c"))
    return staged.where(_allows(F.col("rules"), F.col("c.rt_key"))).select(
        F.col("c.configuration").alias("configuration"), "package", "uuid", "version"
    )


def compat_runtime_matrix(latest: DataFrame, runtimes: Column, runtime: str = RUNTIME_NAME) -> DataFrame:
    """(uuid, package, runtime_version, compatible, n_rules) for every package and runtime version."""
    rules = _applying_rules(latest, runtime)
    staged = latest.select("uuid", "package", rules.alias("rules"), F.explode(runtimes).alias("r"))
    return staged.select(
        "uuid", "package", F.col("r.runtime_version").alias("runtime_version"),
        _allows(F.col("rules"), F.col("r.rt_key")).alias("compatible"), F.size("rules").cast("int").alias("n_rules"),
    )


def stdlib_overlay(compatible: DataFrame, stdlibs: DataFrame, configs: DataFrame) -> DataFrame:
    """Candidates with bundled libraries: a same-named registry package is replaced, or dropped when compiled.

    ``configs`` holds (configuration, runtime_version, compiled) of the chosen configurations.
    """
    bundled = (
        stdlibs.dropDuplicates(["runtime_version", "package"])
        .join(F.broadcast(configs.select("configuration", "runtime_version", "compiled")), "runtime_version")
        .select("configuration", "package", "uuid", "compiled")
    )
    kept = compatible.join(bundled.select("configuration", "package"), ["configuration", "package"], "left_anti")
    added = bundled.where(~F.coalesce(F.col("compiled"), F.lit(False))).select(
        "configuration", "package", "uuid", F.lit(None).cast("string").alias("version"),
    )
    return kept.withColumn("is_stdlib", F.lit(False)).unionByName(added.withColumn("is_stdlib", F.lit(True)))


def common_packages(overlay: DataFrame, n_configs: int) -> DataFrame:
    """(package, uuid, version) records that are candidates in every chosen configuration.

    Grouping treats NULL versions as equal, so bundled libraries match each other.
    """
    return (
        overlay.groupBy("package", "uuid", "version")
        .agg(F.count_distinct("configuration").alias("n"))
        .where(F.col("n") == n_configs)
        .select("package", "uuid", "version")
    )


def pin_requests(requests: DataFrame, common: DataFrame, config_names: list[str]) -> DataFrame:
    """Resolve requested packages against the common set.

    A request with a version, url or rev is taken as given. Otherwise a request
    naming a common package takes that record (its version may be NULL); one
    naming none becomes a ``skip/uninstallable`` row for every configuration.
    Columns: configuration, package, uuid, version, status, reason, duration, input_output.
    """
    pinned_as_given = requests.where(
        F.col("version").isNotNull() | F.col("url").isNotNull() | F.col("rev").isNotNull()
    ).select("package", "uuid", "version")
    plain = requests.where(F.col("version").isNull() & F.col("url").isNull() & F.col("rev").isNull())
    matched = plain.select("package").join(common, "package").select("package", "uuid", "version")
    missing = plain.select("package").join(common.select("package"), "package", "left_anti").distinct()
    skips = missing.select(
        F.explode(F.array(*[F.lit(c) for c in config_names]) if config_names else F.array().cast("array<string>")).alias("configuration"),
        "package",
        F.lit(None).cast("string").alias("uuid"),
        F.lit(None).cast("string").alias("version"),
        F.lit("skip").alias("status"),
        F.lit("uninstallable").alias("reason"),
        F.lit(0.0).alias("duration"),
        F.lit(0).cast("long").alias("input_output"),
    )
    pinned = pinned_as_given.unionByName(matched).select(
        F.lit(None).cast("string").alias("configuration"), "package", "uuid", "version",
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("reason"),
        F.lit(None).cast("double").alias("duration"), F.lit(None).cast("long").alias("input_output"),
    )
    return pinned.unionByName(skips)
