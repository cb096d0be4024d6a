"""Column expressions: naming, labels, vectors and scalar transforms.

Each function returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation.  Array helpers use higher-order
functions; where a value such as a norm is needed for every element it is
computed once in the finishing step of ``aggregate``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "SOURCE_PREFIX", "TARGET_PREFIX", "strip_text", "ENTITY_KEY_LENGTH", "SOURCE_TASK_ALIASES",
    "TARGET_TASK_ALIASES", "RECIST", "MRECIST", "col_of", "domain_of", "entity_key",
    "entity_of", "canonical_source_task", "canonical_target_task", "normalize_cohort",
    "response_label", "nan_to_null", "has_nan", "sigmoid", "l2_normalize", "vector_norm",
    "cosine_similarity", "latent_private", "latent_shared", "join_halves",
    "log_transform", "add_noise", "focal_terms", "format_double", "run_key",
    "seeded_key",
]

# Sample id prefixes of the two domains, matched case-sensitively.
SOURCE_PREFIX = "X-"
TARGET_PREFIX = "TCGA-"
# A patient id is the first 12 characters of a patient sample id.
ENTITY_KEY_LENGTH = 12

# Treatment names that mean another task, per domain: the lab sheet files the
# study drug gemcitabine under a dose alias, clinical records abbreviate 5-FU.
SOURCE_TASK_ALIASES = {"gemcitabine_50mpk": "gemcitabine"}
TARGET_TASK_ALIASES = {"5-fu": "5-fluorouracil"}

# Response categories and the responder label they give, per scheme.
RECIST = {
    "CR": 1, "PR": 1, "COMPLETE RESPONSE": 1, "PARTIAL RESPONSE": 1,
    "SD": 0, "PD": 0, "STABLE DISEASE": 0, "PROGRESSIVE DISEASE": 0,
}
MRECIST = {"MCR": 1, "MPR": 1, "MSD": 1, "MPD": 0}


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Trim leading and trailing whitespace, Unicode spaces such as NBSP included."""
    return F.regexp_replace(col_of(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def domain_of(sample_id="sample_id", source_prefix: str = SOURCE_PREFIX,
              target_prefix: str = TARGET_PREFIX) -> Column:
    """'source', 'target' or NULL from a case-sensitive id prefix."""
    s = col_of(sample_id)
    return (F.when(s.startswith(source_prefix), F.lit("source"))
            .when(s.startswith(target_prefix), F.lit("target")))


def entity_key(sample_id="sample_id", length: int = ENTITY_KEY_LENGTH) -> Column:
    """The patient id: the first ``length`` characters of a patient sample id."""
    return F.substring(col_of(sample_id), 1, length)


def entity_of(sample_id="sample_id", domain="domain") -> Column:
    """The entity a sample belongs to: itself for a xenograft, its patient for a patient sample."""
    return F.when(col_of(domain) == "target", entity_key(sample_id)).otherwise(col_of(sample_id))


def canonical_source_task(raw_name: str) -> str:
    """Task name of a lab-sheet treatment column: lower-cased, aliases resolved, dose kept."""
    low = raw_name.lower()
    return SOURCE_TASK_ALIASES.get(low, low)


def _alias_map(aliases: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])


def canonical_target_task(drug_name="drug_name") -> Column:
    """Task name of a clinical drug name: trimmed, lower-cased, abbreviations resolved."""
    low = F.lower(strip_text(drug_name))
    return F.coalesce(F.element_at(_alias_map(TARGET_TASK_ALIASES), low), low)


def normalize_cohort(cohort="cohort", empty_as_null: bool = True) -> Column:
    c = F.upper(strip_text(cohort))
    if empty_as_null:
        c = F.when(c == "", F.lit(None).cast("string")).otherwise(c)
    return c


def response_label(response="response", scheme: str = "RECIST") -> Column:
    """Binary responder label of a response category; NULL when not evaluable."""
    table = {"RECIST": RECIST, "MRECIST": MRECIST}.get(scheme.upper())
    if table is None:
        raise ValueError(f"unknown response scheme {scheme!r}")
    key = F.upper(strip_text(response))
    return F.element_at(F.create_map(*[F.lit(x) for kv in table.items() for x in kv]), key).cast("int")


def nan_to_null(arr="features") -> Column:
    """Replace NaN elements of a float array with NULL."""
    return F.transform(col_of(arr), lambda x: F.when(F.isnan(x), F.lit(None)).otherwise(x))


def has_nan(arr="features") -> Column:
    return F.exists(col_of(arr), lambda x: F.isnan(x))


def sigmoid(logit) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_of(logit).cast("double")))


def vector_norm(arr) -> Column:
    return F.sqrt(F.aggregate(col_of(arr), F.lit(0.0),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def l2_normalize(arr, eps: float = 1e-12) -> Column:
    """``v / max(|v|, eps)``; the norm is computed once per row, in the finishing step."""
    a = col_of(arr)
    return F.aggregate(
        a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"),
        lambda acc: F.transform(a, lambda x: x.cast("double") / F.greatest(F.sqrt(acc), F.lit(eps))))


def cosine_similarity(a, b, eps: float = 1e-8) -> Column:
    """Row-wise cosine of two equal-length vectors, each norm floored at ``eps``."""
    z = F.arrays_zip(col_of(a).alias("a"), col_of(b).alias("b"))
    init = F.struct(F.lit(0.0).alias("ab"), F.lit(0.0).alias("aa"), F.lit(0.0).alias("bb"))

    def step(acc, e):
        x, y = e["a"].cast("double"), e["b"].cast("double")
        return F.struct((acc["ab"] + x * y).alias("ab"), (acc["aa"] + x * x).alias("aa"),
                        (acc["bb"] + y * y).alias("bb"))

    def finish(acc):
        return acc["ab"] / (F.greatest(F.sqrt(acc["aa"]), F.lit(eps))
                            * F.greatest(F.sqrt(acc["bb"]), F.lit(eps)))

    return F.aggregate(z, init, step, finish)


def latent_private(z) -> Column:
    """First half of a latent code (the private part)."""
    c = col_of(z)
    return F.slice(c, 1, F.size(c) / 2)


def latent_shared(z) -> Column:
    """Second half of a latent code (the shared part)."""
    c = col_of(z)
    half = (F.size(c) / 2).cast("int")
    return F.slice(c, half + 1, half)


def join_halves(private, shared) -> Column:
    return F.concat(col_of(private), col_of(shared))


def log_transform(arr, base: float = 2.0, offset: float = 1.0) -> Column:
    """Element-wise ``log_base(v + offset)``; NULL stays NULL."""
    return F.transform(col_of(arr), lambda x: F.log(float(base), x.cast("double") + F.lit(offset)))


def seeded_key(seed, *parts) -> Column:
    """Reproducible pseudo-random order key: md5 of ``seed:part1:part2...``."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[col_of(p).cast("string") for p in parts]))


def _unit_uniform(h: Column) -> Column:
    # 53 random bits of a 64-bit hash, mapped into the open interval (0, 1)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))


def add_noise(arr, row_key, sd: float = 0.1, seed: int = 2025, stream: str = "shared") -> Column:
    """Add Gaussian noise N(0, sd²) to every element, drawn by Box-Muller from a hash.

    The draw depends only on ``(seed, stream, row_key, position)``: the same row
    gets the same noise under any partitioning, and each encoder (``stream``)
    gets its own independent draw.
    """
    key = col_of(row_key)

    def noisy(x, i):
        u1 = _unit_uniform(F.xxhash64(F.lit(seed), F.lit(stream), key, i, F.lit(1)))
        u2 = _unit_uniform(F.xxhash64(F.lit(seed), F.lit(stream), key, i, F.lit(2)))
        z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
        return x.cast("double") + F.lit(sd) * z

    return F.transform(col_of(arr), noisy)


def focal_terms(logit, label, alpha: float = 0.25, gamma: float = 2.0, eps: float = 1e-9) -> Column:
    """Per-row focal loss of a logit against a 0/1 label."""
    x = col_of(logit).cast("double")
    y = col_of(label).cast("double")
    p = sigmoid(x)
    return (F.lit(-alpha) * y * F.pow(1 - p, gamma) * F.log(p + F.lit(eps))
            - F.lit(1 - alpha) * (1 - y) * F.pow(p, gamma) * F.log(1 - p + F.lit(eps)))


def format_double(x) -> Column:
    """Shortest decimal text of a double, always with a fractional part (2.0, 0.5, 0.0001)."""
    c = col_of(x).cast("double")
    s = c.cast("string")
    plain = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,18)").cast("string"), "0+$", ""),
                             r"\.$", ".0")
    return F.when(F.instr(s, "E") > 0, plain).otherwise(s)


def run_key(params: list[str]) -> Column:
    """Settings key in the fixed parameter order, e.g. ``pretrain_num_epochs_200_latent_dim_32_trade_off_2.0``."""
    parts = []
    for name in params:
        c = F.col(name)
        parts += [F.lit(name), F.when(c.cast("string").rlike(r"^-?\d+$"), c.cast("string"))
                  .otherwise(format_double(c))]
    return F.concat_ws("_", *parts)
