"""Runtime releases and CI build exports: flattening, resolution and CI statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecoscope.functions.ranking import dense_rank_of
from ecoscope.functions.versions import parse_version

FINISHED_STATES = ("finished", "passed", "failed")
ARTIFACT_STATES = ("passed", "finished")
FAILED_JOB_STATES = ("failed", "broken")
ARCHES = ["x86_64", "aarch64", "i686", "powerpc64le"]
DEFAULT_TRIPLET = "x86_64-linux-gnu"
# Accepted CI time texts: ISO date T time (optional fraction, optional Z) or date space time, all UTC.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?| [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)$"


def parse_ci_time(text: Column) -> Column:
    """A CI timestamp text as a UTC timestamp, NULL when it is missing or in no accepted form."""
    norm = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")
    return F.when(text.rlike(TIME_PATTERN), norm.try_cast("timestamp"))


def _kept_builds(builds: DataFrame, branch: str | None, states) -> DataFrame:
    b = builds
    if branch is not None:
        b = b.where(F.col("branch") == branch)
    if states is not None:
        b = b.where(F.col("state").isin(list(states)))
    return b


def ci_job_rows(builds: DataFrame, branch: str | None = None, states=FINISHED_STATES) -> DataFrame:
    """Every job of the kept builds with its position, parsed times and build fields."""
    b = _kept_builds(builds, branch, states)
    j = b.select(
        "build_id", "commit", "created_at", "number", "branch",
        F.posexplode("jobs").alias("pos", "j"),
    )
    return j.select(
        F.col("j.id").alias("job_id"), "build_id", "pos", F.col("j.step_key").alias("step_key"),
        parse_ci_time(F.col("created_at")).alias("date"),
        parse_ci_time(F.col("j.started_at")).alias("started"),
        parse_ci_time(F.col("j.finished_at")).alias("finished"),
        F.col("j.started_at").alias("started_text"), F.col("j.finished_at").alias("finished_text"),
        F.col("j.agent.name").alias("agent"), F.col("j.state").alias("state"), "commit",
        F.col("j.raw_log_url").alias("log_url"), F.col("j.web_url").alias("web_url"),
    )


def ci_jobs_flatten(builds: DataFrame, branch: str | None = None, states=FINISHED_STATES) -> DataFrame:
    """One timed row per job of the kept builds with a step key, a start and a finish."""
    rows = ci_job_rows(builds, branch, states)
    timed = rows.where(F.col("step_key").isNotNull() & F.col("started").isNotNull() & F.col("finished").isNotNull())
    elapsed = (F.unix_millis("finished") - F.unix_millis("started")) / F.lit(1000.0)
    return timed.select(
        "job_id", "build_id", "step_key", "date", elapsed.alias("elapsed"), "agent", "state", "commit",
        "log_url", "web_url", "started",
    )


def untimed_jobs(builds: DataFrame, branch: str | None = None, states=FINISHED_STATES) -> DataFrame:
    """Jobs with a step key whose start or finish text is missing or unparsable."""
    rows = ci_job_rows(builds, branch, states)
    return rows.where(F.col("step_key").isNotNull() & (F.col("started").isNull() | F.col("finished").isNull())).select(
        "job_id", "build_id", "step_key", "started_text", "finished_text"
    )


def ci_job_attributes(builds: DataFrame) -> DataFrame:
    """(job_id, scope, key, value): each job's environment and its build's metadata."""
    jobs = builds.select("meta_data", F.explode("jobs").alias("j"))
    env = jobs.select(F.col("j.id").alias("job_id"), F.explode("j.env").alias("key", "value")).withColumn(
        "scope", F.lit("env")
    )
    meta = jobs.select(F.col("j.id").alias("job_id"), F.explode("meta_data").alias("key", "value")).withColumn(
        "scope", F.lit("meta")
    )
    return env.unionByName(meta).select("job_id", "scope", "key", "value")


def ci_step_durations(jobs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily job count and approximate p50 and p90 of elapsed time per step."""
    q = F.percentile_approx("elapsed", [0.5, 0.9], accuracy)
    return jobs.groupBy("step_key", F.to_date("started").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("step_key", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def ci_agent_utilisation(jobs: DataFrame) -> DataFrame:
    """Busy seconds, job counts and failed jobs per agent and day of job start."""
    return (
        jobs.where(F.col("agent").isNotNull())
        .groupBy("agent", F.to_date("started").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_jobs"),
            F.sum("elapsed").alias("busy_seconds"),
            F.count_if(F.col("state").isin(*FAILED_JOB_STATES)).cast("long").alias("n_failed"),
        )
    )


def ci_artifact_resolve(builds: DataFrame) -> DataFrame:
    """Per (branch, arch): the newest build with a binary build job, and that job's first artifact."""
    b = builds.where(F.col("state").isin(*ARTIFACT_STATES)).withColumn("created", parse_ci_time(F.col("created_at")))
    b = b.where(F.col("created").isNotNull())
    j = b.select("build_id", "branch", "commit", "number", "created", F.posexplode("jobs").alias("pos", "j"))
    arch = F.regexp_extract(F.col("j.step_key"), r"^build_(.+)-linux-gnu$", 1)
    j = j.withColumn("arch", arch).where(F.col("arch").isin(ARCHES))
    first_job = j.groupBy("build_id", "branch", "commit", "number", "created", "arch").agg(
        F.min(F.struct("pos", F.col("j.artifacts").alias("artifacts"))).alias("fj")
    )
    newest = first_job.groupBy("branch", "arch").agg(
        F.max(F.struct("created", "number", "build_id", "commit", F.col("fj.artifacts").alias("artifacts"))).alias("n")
    )
    art = F.get(F.col("n.artifacts"), 0)
    return newest.select(
        "branch", "arch", F.col("n.build_id").alias("build_id"), F.col("n.commit").alias("commit"),
        art["filename"].alias("filename"), art["download_url"].alias("url"), art["sha1sum"].alias("sha1"),
    )


def release_resolve(configs: DataFrame, releases: DataFrame) -> DataFrame:
    """(configuration, version, url, sha256): each configuration's runtime release file.

    ``stable`` is the highest release without a prerelease, chosen before the
    platform is looked at; other specs must equal a release after cleaning. The
    file is the first one listed for the configuration's triplet.
    """
    rel = releases.select("version", "files", parse_version(F.col("version")).alias("p")).where(
        F.col("p.key").isNotNull()
    )
    by_key = rel.groupBy(F.col("p.key").alias("want")).agg(F.min(F.struct("version", "files")).alias("r"))
    stable = rel.where(~F.col("p.is_prerelease")).agg(
        F.max(F.struct(F.col("p.key").alias("k"), "version", "files")).alias("s")
    ).select(F.lit("stable").alias("want"), F.struct(F.col("s.version").alias("version"), F.col("s.files").alias("files")).alias("r"))
    targets = by_key.unionByName(stable).where(F.col("r.version").isNotNull())
    cfg = configs.select(
        "configuration",
        F.coalesce("triplet", F.lit(DEFAULT_TRIPLET)).alias("triplet"),
        F.when(F.col("runtime_version") == "stable", F.lit("stable"))
        .otherwise(parse_version(F.col("runtime_version"))["key"]).alias("want"),
    )
    j = cfg.join(targets, "want", "left")
    f = F.get(F.filter(F.col("r.files"), lambda x: x["triplet"] == F.col("triplet")), 0)
    return j.select(
        "configuration",
        F.when(f.isNotNull(), F.col("r.version")).alias("version"),
        f["url"].alias("url"),
        f["sha256"].alias("sha256"),
    )


def runtime_source(configs: DataFrame, releases: DataFrame, artifacts: DataFrame) -> DataFrame:
    """(configuration, source, location): local, build, release or nightly, and where from.

    Setting build flags or commands, even to empty values, rules out prebuilt binaries.
    """
    rel = release_resolve(configs, releases).select("configuration", F.col("url").alias("release_url"))
    nightly = artifacts.where(F.col("branch") == "main").select("arch", F.col("url").alias("nightly_url"))
    c = configs.select(
        "configuration", "runtime_version", "runtime_is_local", "buildflags", "buildcommands",
        F.split(F.coalesce("triplet", F.lit(DEFAULT_TRIPLET)), "-")[0].alias("arch"),
    )
    j = c.join(rel, "configuration", "left").join(F.broadcast(nightly), "arch", "left")
    local = F.coalesce(F.col("runtime_is_local"), F.lit(False))
    custom = F.col("buildflags").isNotNull() | F.col("buildcommands").isNotNull()
    source = (
        F.when(local, F.lit("local"))
        .when(custom, F.lit("build"))
        .when(F.col("release_url").isNotNull(), F.lit("release"))
        .when(F.col("runtime_version") == "nightly", F.lit("nightly"))
        .otherwise(F.lit("build"))
    )
    location = (
        F.when(local, F.col("runtime_version"))
        .when(custom, F.lit(None).cast("string"))
        .when(F.col("release_url").isNotNull(), F.col("release_url"))
        .when(F.col("runtime_version") == "nightly", F.col("nightly_url"))
    )
    return j.select("configuration", source.alias("source"), location.alias("location"))


def resolve_refs(specs: DataFrame, tags: DataFrame, home: str) -> DataFrame:
    """(spec, repo, ref, modifier, error): which repository and ref each runtime source names.

    A source is ``repo#ref``, or a ref of the repository ``home``. From its first ``~`` or ``^`` on, a ref
    says how far to step back, its modifier. The ref ``stable`` stands for the repository's highest release
    in ``tags`` (repo, tag); without one it stays, with an error. A source with several ``#`` is invalid.
    """
    released = tags.where(~F.col("tag").contains("-")).withColumn("key", parse_version(F.col("tag"))["key"])
    released = released.where("key is not null").groupBy("repo").agg(F.max(F.struct("key", "tag"))["tag"].alias("tag"))
    signs = F.length("spec") - F.length(F.replace(F.col("spec"), F.lit("#")))
    whole = F.substring_index("spec", "#", -1)
    step = F.regexp_extract(whole, r"(?s)[~^].*$", 0)
    parts = specs.select("spec").distinct().select(
        "spec",
        F.when(signs == 0, home).when(signs == 1, F.substring_index("spec", "#", 1)).alias("repo"),
        F.when(signs < 2, F.regexp_replace(whole, r"(?s)[~^].*$", "")).alias("ref"),
        F.when((signs < 2) & (step != ""), step).alias("modifier"),
        F.when(signs > 1, "invalid_spec").alias("error"),
    )
    stable = F.coalesce(F.col("ref") == "stable", F.lit(False))
    return parts.join(released, "repo", "left").select(
        "spec", "repo", F.when(stable, F.coalesce("tag", "ref")).otherwise(F.col("ref")).alias("ref"), "modifier",
        F.when(stable & F.col("tag").isNull(), "no_release").otherwise(F.col("error")).alias("error"),
    )


def runtime_builds(builds: DataFrame, branch: str = "main", step_key: str = f"build_{DEFAULT_TRIPLET}") -> DataFrame:
    """(build_id, created, place): the builds of ``branch`` that made a runtime, numbered in order of time."""
    made = builds.where((F.col("branch") == branch) & F.col("state").isin(*ARTIFACT_STATES))
    made = made.where(F.exists("jobs", lambda j: F.coalesce(j["step_key"] == step_key, F.lit(False))))
    made = made.select("build_id", "number", parse_ci_time(F.col("created_at")).alias("created")).where("created is not null")
    order = F.format_string("%020d%020d", F.unix_micros("created"), F.col("number")).alias("order")
    return dense_rank_of(made.select("build_id", "created", order), "order", out="place").drop("order")


def runtime_bisect(regressions: DataFrame, began: DataFrame, runtimes: DataFrame) -> DataFrame:
    """For packages that one change of the runtime broke, the builds that can be to blame and the one to test next.

    ``regressions`` has (configuration, last_good, first_bad, package), ``began`` (evaluation, at) and
    ``runtimes`` the result of :func:`runtime_builds`. An evaluation ran on the newest build made before it
    began; it is looked up among those of the same day, else among each earlier day's last ones.
    """
    groups = regressions.groupBy("configuration", "last_good", "first_bad").agg(F.sort_array(F.collect_set("package")).alias("packages"))
    wanted = groups.select(F.explode(F.array("last_good", "first_bad")).alias("evaluation")).distinct()
    wanted = wanted.join(began, "evaluation").withColumn("day", F.to_date("at"))
    known = runtimes.withColumn("day", F.to_date("created")).withColumn("build", F.struct("place", "build_id"))
    days = known.groupBy("day").agg(F.max("build").alias("last")).join(wanted.select("day").distinct(), "day", "full")
    # One row per day, so a single ordered window stays small.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.max("last").over(earlier).alias("before"))
    same = wanted.join(known, "day").where("created <= at").groupBy("evaluation").agg(F.max("build").alias("same"))
    ran = wanted.join(days, "day").join(same, "evaluation", "left").select("evaluation", F.coalesce("same", "before").alias("build"))
    good, bad = (ran.withColumnsRenamed({"evaluation": e, "build": b}) for e, b in (("last_good", "good"), ("first_bad", "bad")))
    rows = groups.join(good, "last_good", "left").join(bad, "first_bad", "left")
    rows = rows.withColumn("n_suspects", F.col("bad.place") - F.col("good.place"))
    middle = F.when(F.col("n_suspects") > 0, F.expr("good.place + (n_suspects + 1) div 2"))
    following = runtimes.select("place", F.col("build_id").alias("next_build"))
    return rows.withColumn("place", middle).join(following, "place", "left").select(
        "configuration", "last_good", "first_bad", "packages", F.col("good.build_id").alias("good_build"),
        F.col("bad.build_id").alias("bad_build"), "n_suspects", "next_build",
    )
