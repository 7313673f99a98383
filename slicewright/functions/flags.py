"""Write modes, target names and status values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS = "SUCCESS"
FAILED = "FAILED"
SUCCESS_MESSAGE = "File processed successfully"
FAILURE_MESSAGE = "File processing failed"

FULL, BATCH, PURGE = "FULL", "BATCH", "PURGE"
MODES = (FULL, BATCH, PURGE)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def load_mode(truncate_load_flag: Column | str, del_flg: Column | str) -> Column:
    """Write mode of a rule from its two case-insensitive, untrimmed flags.

    FULL when the truncate flag is ``Y``/``y``; otherwise NULL when that flag is
    NULL; otherwise PURGE when the rule's ``del_flg`` is ``Y``/``y``; otherwise
    BATCH when ``del_flg`` is not NULL; otherwise NULL.  NULL means the rule
    cannot be loaded.
    """
    t, d = _col(truncate_load_flag), _col(del_flg)
    return (F.when(F.upper(t) == F.lit("Y"), F.lit(FULL))
            .when(t.isNull(), F.lit(None).cast("string"))
            .when(F.upper(d) == F.lit("Y"), F.lit(PURGE))
            .when(d.isNotNull(), F.lit(BATCH)))


def database_name(base: str, environment: str) -> str:
    """``base`` in production (environment exactly ``prod``), otherwise
    ``base_<ENVIRONMENT>``."""
    return base if environment == "prod" else f"{base}_{environment.upper()}"


def target_name(base: str, environment: str, target_schema: Column | str,
                target_table: Column | str) -> Column:
    """Fully qualified ``database.schema.table``; NULL if a part is NULL."""
    return F.concat(F.lit(database_name(base, environment) + "."), _col(target_schema),
                    F.lit("."), _col(target_table))


def normalized_status(status: Column | str) -> Column:
    """SUCCESS when the raw status, space-trimmed and upper-cased, is SUCCESS;
    FAILED otherwise, NULL included."""
    return F.when(is_success_status(status), F.lit(SUCCESS)).otherwise(F.lit(FAILED))


def is_success_status(status: Column | str) -> Column:
    """True when the space-trimmed, upper-cased status is SUCCESS; never NULL."""
    return F.coalesce(F.upper(F.trim(_col(status))) == F.lit(SUCCESS), F.lit(False))


def mixed_status(statuses: Column | str, status: Column | str) -> Column:
    """FAILED when a set of statuses has more than one member, else the status."""
    return F.when(F.size(_col(statuses)) > 1, F.lit(FAILED)).otherwise(_col(status))


def ledger_message(status: Column | str, message: Column | str) -> Column:
    """The ledger's message: a fixed text for failures, the outcome's otherwise."""
    return F.when(_col(status) == F.lit(FAILED), F.lit(FAILURE_MESSAGE)).otherwise(_col(message))
