"""Log patterns that classify a test run, as ordered data.

A rule is ``(name, kind, pattern)``: ``kind`` is ``literal`` (substring test) or
``regex`` (Java regex, unanchored, case-sensitive). Regexes run with the
``(?d)`` flag so that ``.`` stops only at ``\\n``, and word boundaries are
written as explicit ASCII look-behinds so they do not depend on the JVM's
Unicode settings.

Every rule becomes one boolean of a ``log_flags`` struct, computed where the log
is stored. The classification stages read only these flags, so logs never
travel through a shuffle to be classified. Another ecosystem can supply its
own rules with the same flag names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WORD_START = r"(?<![A-Za-z0-9_])"

# Patterns the test runner and the runtime print, grouped by the stage that reads them.
DEFAULT_RULES: list[tuple[str, str, str]] = [
    # Second stage: an inactivity kill after the work had ended.
    ("testing_completed", "literal", "Testing completed after"),
    ("loading_completed", "literal", "Loading completed after"),
    ("phase_failed", "regex", r"(Loading|Testing) failed after"),
    # Fourth and fifth stages: crash signatures.
    ("gc_error", "literal", "GC error (probable corruption)"),
    ("codegen", "regex", r"Failed to verify .+, dumping entire module"),
    ("unreachable", "literal", "Unreachable reached"),
    ("internal", "literal", "Internal error:"),
    ("abort_signal", "regex", r"signal \(.+\): Abort"),
    ("abort_received", "literal", "(received signal: 6)"),
    ("segv_signal", "regex", r"signal \(.+\): Segmentation fault"),
    ("segv_received", "literal", "(received signal: 11)"),
    ("gc_frame", "regex", ASCII_WORD_START + r"(jl_|ijl_|_jl_|)gc_"),
    # Sixth stage: failure reasons.
    ("binary_dependency", "literal", "cannot open shared object file: No such file or directory"),
    ("missing_dependency", "regex", r"Package .+ does not have .+ in its dependencies"),
    ("missing_package", "regex", r"Package .+ not found in current path"),
    ("net_clone", "literal", "failed to clone from"),
    ("net_http_request", "regex", r"HTTP/\d \d+ while requesting"),
    ("net_resolve_host", "literal", "Could not resolve host"),
    ("net_resolve_timeout", "literal", "Resolving timed out after"),
    ("net_download", "literal", "Could not download"),
    ("net_http_error", "regex", r"Error: HTTP/\d \d+"),
    ("net_name_resolution", "literal", "Temporary failure in name resolution"),
    ("net_address_in_use", "literal", "listen: address already in use"),
    ("net_refused", "literal", "connect: connection refused"),
    ("method_overwriting", "literal", "Method overwriting is not permitted"),
    ("syntax", "literal", "ERROR: LoadError: syntax"),
    ("precompile", "literal", "Failed to precompile"),
    ("errored_testing", "regex", r"Package .+ errored during testing"),
    ("tests_did_not_pass", "literal", "Some tests did not pass"),
    ("zero_errored", "literal", "0 errored"),
]

NETWORK_FLAGS = [name for name, _, _ in DEFAULT_RULES if name.startswith("net_")]


def untestable_needle(package: Column) -> Column:
    """The message a run prints when its own package has no test entry point."""
    return F.concat(F.lit("Package "), package, F.lit(" did not provide a `test/runtests.jl` file"))


def rule_test(log: Column, kind: str, pattern: str) -> Column:
    if kind == "literal":
        return log.contains(pattern)
    return log.rlike("(?d)" + pattern)


def log_flags(log: Column, package: Column, rules: list[tuple[str, str, str]] = DEFAULT_RULES) -> Column:
    """struct of one boolean per rule plus ``untestable``; a NULL log matches nothing."""
    text = F.coalesce(log, F.lit(""))
    fields = [rule_test(text, kind, pattern).alias(name) for name, kind, pattern in rules]
    fields.append(text.contains(untestable_needle(package)).alias("untestable"))
    return F.struct(*fields)


def empty_flags(rules: list[tuple[str, str, str]] = DEFAULT_RULES) -> Column:
    """The flags of an empty log."""
    return F.struct(*[F.lit(False).alias(name) for name, _, _ in rules], F.lit(False).alias("untestable"))
