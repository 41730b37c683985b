"""Rule sets of the customer and address sheets.

Field names and messages are part of the registry's output: rejected rows
carry them in ``motivo_rejeicao`` and downstream reports group by them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.parse import is_calendar_date, is_datetime
from strata.functions.text import WHITESPACE_CLASS, blank, strip_space
from strata.operators.validation import Rule

# Messages of the rule sets, as stored in motivo_rejeicao.
REQUIRED = "campo obrigatório"
BAD_FORMAT = "formato inválido"
BAD_VALUE = "valor inválido"
NO_CUSTOMER = "cliente inexistente"
BAD_CEP = "cep inválido"
BAD_DATE = "data inválida"

# Allowed customer statuses: active, inactive, suspended (exact text).
STATUS_VALUES = ["ativo", "inativo", "suspenso"]

# Taxpayer number ddd.ddd.ddd-dd and postal code ddddd-ddd, any decimal digit.
CPF_MASK = r"^\p{Nd}{3}\.\p{Nd}{3}\.\p{Nd}{3}-\p{Nd}{2}\z"
CEP_MASK = r"^\p{Nd}{5}-\p{Nd}{3}\z"

# One '@' with text before it, and a '.' inside the domain with text around it.
EMAIL_MASK = r"^[^@]+@[^@]+\.[^@]+\z"

OWNER_FOUND = "_owner_found"


# The usual way to write both, which needs no further look at the text.
PLAIN_CPF = r"^[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\z"
PLAIN_CEP = r"^[0-9]{5}-[0-9]{3}\z"


def cpf_ok(c: Column) -> Column:
    return c.rlike(PLAIN_CPF) | strip_space(c).rlike(CPF_MASK)


def cep_ok(c: Column) -> Column:
    return c.rlike(PLAIN_CEP) | strip_space(c).rlike(CEP_MASK)


def email_ok(c: Column) -> Column:
    """Optional e-mail: NULL and the empty string pass."""
    return c.isNull() | (c == F.lit("")) | strip_space(c).rlike(EMAIL_MASK)


def status_ok(c: Column) -> Column:
    return c.isin(STATUS_VALUES)


CUSTOMER_RULES = [
    Rule("id_cliente", REQUIRED),
    Rule("nome", REQUIRED),
    Rule("cpf", REQUIRED, cpf_ok, BAD_FORMAT),
    Rule("data_nascimento", REQUIRED, is_calendar_date, BAD_FORMAT),
    Rule("status", REQUIRED, status_ok, BAD_VALUE),
    Rule("email", None, email_ok, BAD_FORMAT),
]

# The same rules where an e-mail must be given.
CUSTOMER_RULES_WITH_EMAIL = [*CUSTOMER_RULES[:-1], Rule("email", BAD_FORMAT, email_ok, BAD_FORMAT)]

# The owner rule reads the flag added by joining the delivery's accepted
# customers (see strata.plans.registry.validate_addresses).
ADDRESS_RULES = [
    Rule("id_endereco", REQUIRED),
    Rule("id_cliente", REQUIRED, lambda c: F.col(OWNER_FOUND), NO_CUSTOMER),
    Rule("cep", BAD_CEP, cep_ok, BAD_CEP),
    Rule("data_evento", BAD_DATE, is_datetime, BAD_DATE),
]


# ------------------------------------------------------------------ repairs

TIME_OF_DAY = r"([ T]([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9])?"
DAY_FIRST = rf"^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}){TIME_OF_DAY}\z"
YEAR_FIRST = rf"^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}}){TIME_OF_DAY}\z"


def repaired_cpf(c: Column) -> Column:
    """Eleven digits with any dots, hyphens and white space, written in the mask."""
    digits = F.regexp_replace(c, rf"[.\-{WHITESPACE_CLASS}]", "")
    masked = F.regexp_replace(digits, "^(...)(...)(...)(..)$", "$1.$2.$3-$4")
    return F.when(digits.rlike(r"^[0-9]{11}\z"), masked).otherwise(c)


def repaired_date(c: Column) -> Column:
    """A real date written day first, unpadded or with a time of day, as yyyy-MM-dd."""
    t = strip_space(c)
    day_first = t.rlike(DAY_FIRST)
    pattern = [(DAY_FIRST, (3, 2, 1)), (YEAR_FIRST, (1, 2, 3))]
    dates = [F.concat_ws("-", *[F.lpad(F.regexp_extract(t, p, i), n, "0") for i, n in zip(at, (4, 2, 2))]) for p, at in pattern]
    date = F.when(day_first, dates[0]).when(t.rlike(YEAR_FIRST), dates[1])
    return F.when(is_calendar_date(date), date).otherwise(c)


# Repairs of customer fields whose fault is a mere slip of format.
CUSTOMER_REPAIRS = {
    "email": lambda c: F.when(~blank(c), c),
    "cpf": repaired_cpf,
    "data_nascimento": repaired_date,
    "status": lambda c: F.lower(strip_space(c)),
}
