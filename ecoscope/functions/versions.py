"""Version strings: cleaning, prerelease detection and a sortable key.

Versions are ``major.minor[.patch][-prerelease][+build]`` with an optional leading
``v``; anything else that starts ``x.y.z-`` keeps its ``x.y.z``. The key is a
plain string whose byte order is version order, so ``orderBy``, ``max_by``,
range predicates and joins need no UDF:

* each of major, minor and patch is its number of digits, in ten places, and then the digits;
* a release appends ``~``; a prerelease appends ``#`` and its identifiers joined
  by ``!`` (numeric ones as ``0`` plus such a number, textual ones as ``1``
  plus the text, an empty one as nothing), so a prerelease sorts before its
  release and a shorter identifier list before a longer one;
* build metadata follows a space, encoded like prerelease identifiers, so it
  only breaks ties and an absent build sorts first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IDS = r"[0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*"
# Full form: optional v, major.minor, optional .patch, optional -prerelease, optional +build.
STRICT_PATTERN = rf"^v?([0-9]+)\.([0-9]+)(?:\.([0-9]+))?(-({_IDS})?)?(\+({_IDS})?)?$"
# Fallback: the leading x.y.z of x.y.z-anything (vendor suffixes such as kernels use).
LOOSE_PATTERN = r"^([0-9]+)\.([0-9]+)\.([0-9]+)-"
# Output values of the test runner: major.minor.patch with optional prerelease and build.
SEMVER_PATTERN = rf"^[0-9]+\.[0-9]+\.[0-9]+(-{_IDS})?(\+{_IDS})?$"


def _strip_zeros(c: Column) -> Column:
    return F.regexp_replace(c, r"^0+(?=[0-9])", "")


def _number_key(c: Column) -> Column:
    """Digits of any length as text that sorts by value: how many there are comes first."""
    digits = _strip_zeros(c)
    return F.concat(F.lpad(F.length(digits).cast("string"), 10, "0"), digits)


def _ident_key(ids: Column) -> Column:
    parts = F.split(ids, r"\.")
    return F.array_join(
        F.transform(
            parts,
            lambda x: F.when(x == "", F.lit(""))
            .when(x.rlike(r"^[0-9]+$"), F.concat(F.lit("0"), _number_key(x)))
            .otherwise(F.concat(F.lit("1"), x)),
        ),
        "!",
    )


def _parts(raw: Column) -> dict[str, Column]:
    """Cleaned text, prerelease flag and sort key of a raw version string (NULL if it is no version)."""
    strict = raw.rlike(STRICT_PATTERN)
    loose = raw.rlike(LOOSE_PATTERN)

    def grp(i: int) -> Column:
        return F.regexp_extract(raw, STRICT_PATTERN, i)

    def lgrp(i: int) -> Column:
        return F.regexp_extract(raw, LOOSE_PATTERN, i)

    major = F.when(strict, grp(1)).when(loose, lgrp(1))
    minor = F.when(strict, grp(2)).when(loose, lgrp(2))
    patch = F.when(strict, F.when(grp(3) == "", F.lit("0")).otherwise(grp(3))).when(loose, lgrp(3))
    has_pre = F.when(strict, grp(4) != "").when(loose, F.lit(False))
    has_build = F.when(strict, grp(6) != "").when(loose, F.lit(False))
    pre = F.when(strict, grp(5)).otherwise(F.lit(""))
    build = F.when(strict, grp(7)).otherwise(F.lit(""))

    core = F.concat_ws(".", _strip_zeros(major), _strip_zeros(minor), _strip_zeros(patch))
    text = F.concat(
        core,
        F.when(has_pre, F.concat(F.lit("-"), pre)).otherwise(F.lit("")),
        F.when(has_build, F.concat(F.lit("+"), build)).otherwise(F.lit("")),
    )
    key = F.concat(
        _number_key(major),
        F.lit("."),
        _number_key(minor),
        F.lit("."),
        _number_key(patch),
        F.when(has_pre, F.concat(F.lit("#"), _ident_key(pre))).otherwise(F.lit("~")),
        F.when(has_build, F.concat(F.lit(" "), _ident_key(build))).otherwise(F.lit("")),
    )
    ok = strict | loose
    return {"version": F.when(ok, text), "is_prerelease": F.when(ok, has_pre), "key": F.when(ok, key)}


def parse_version(raw: Column) -> Column:
    """struct(version, is_prerelease, key) of a raw version string; all NULL if it is no version."""
    p = _parts(raw)
    return F.named_struct(
        F.lit("version"), p["version"], F.lit("is_prerelease"), p["is_prerelease"], F.lit("key"), p["key"]
    )


def version_key(raw: Column) -> Column:
    """Sortable key of a raw version string, NULL if it is no version."""
    return _parts(raw)["key"]


def in_range(key: Column, lo_key: Column, hi_key: Column) -> Column:
    """``key`` lies in the half-open range [lo, hi); a NULL bound is unbounded."""
    return (lo_key.isNull() | (key >= lo_key)) & (hi_key.isNull() | (key < hi_key))
