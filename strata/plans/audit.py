"""The registry's data-quality invariants over raw, stage and mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality as Q

# A taxpayer number known to be invalid that must never reach raw.
FORBIDDEN_CPFS = ["12345678910"]

# Strict postal code and date-time layouts of the stored layers.
STRICT_CEP = "^[0-9]{5}-[0-9]{3}$"
STRICT_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

INT_TYPES = ["int", "bigint"]


def strict_datetime_ok(column: str):
    c = F.col(column)
    return c.rlike(STRICT_DATETIME) & F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()


def layer_checks(tables: dict[str, DataFrame]) -> dict[str, list[Q.Check]]:
    """The invariants of a loaded registry, grouped by check name. ``tables`` may lack those that a wanted check doesn't read."""
    return {
        "check_not_empty": [
            Q.not_empty("raw_clientes"),
            Q.not_empty("raw_enderecos"),
            Q.not_empty("stage_enderecos"),
            Q.not_empty("analytics_clientes"),
        ],
        "check_not_null": [
            Q.not_null("raw_clientes", "id_cliente"),
            Q.not_null("raw_enderecos", "id_endereco"),
            Q.not_null("raw_enderecos", "id_cliente"),
        ],
        "check_columns": [
            Q.has_column("raw_clientes", "data_processamento"),
            Q.has_column("raw_enderecos", "data_processamento"),
            *[Q.has_column("analytics_clientes", c) for c in ("id_cliente", "nome", "estado", "idade")],
        ],
        "check_types": [
            Q.has_type("stage_clientes", "id_cliente", INT_TYPES),
            Q.has_type("stage_enderecos", "id_endereco", INT_TYPES),
            Q.has_type("stage_enderecos", "id_cliente", INT_TYPES),
            Q.has_type("stage_clientes", "data_nascimento", ["date"]),
            Q.has_type("stage_enderecos", "data_evento", ["timestamp"]),
        ],
        "check_unique": [
            Q.unique("stage_clientes", "id_cliente"),
            Q.unique("stage_enderecos", "id_endereco"),
        ],
        "check_references": [
            Q.references("stage_enderecos", "id_cliente", tables.get("stage_clientes")),
        ],
        "check_allowed_values": [Q.allowed_values("analytics_clientes", "status", ["ativo"])],
        "check_range": [Q.in_range("analytics_clientes", "idade", 0)],
        "check_forbidden_values": [Q.forbidden_values("raw_clientes", "cpf", FORBIDDEN_CPFS)],
        "check_pattern": [Q.pattern("raw_enderecos", "cep", STRICT_CEP)],
        "check_parseable": [
            Q.parseable("raw_enderecos", "data_evento", strict_datetime_ok("data_evento"))
        ],
    }


# The checks of a full audit, in report order.
AUDIT = [
    "check_not_empty",
    "check_not_null",
    "check_columns",
    "check_types",
    "check_unique",
    "check_references",
    "check_allowed_values",
    "check_range",
]


def audit(spark: SparkSession, tables: dict[str, DataFrame], names=AUDIT) -> DataFrame:
    checks = layer_checks(tables)
    return Q.run_checks(spark, tables, [c for n in names for c in checks[n]])
