"""Drift detection between a partner's copy of the guide and the current guide."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airgrid.functions.text import tidy
from airgrid.operators.airings import IS_DELETED, filter_in_window
from airgrid.operators.delivery import IS_PROCESSED, sent_files
from airgrid.operators.joins import lookup, with_group_aggregates
from airgrid.operators.ordered import first_per_group
from airgrid.settings import GuideWindow
from airgrid.sources.tables import GUIDE_DAY

_COMPARED_FIELDS = {
    "start": "unix_start_time",
    "end": "unix_end_time",
    "title_en": "title_en",
    "title_vi": "title_vi",
}
_PARTNER_SERVICE_KEY = ["partner", "name_key"]


def detect_guide_drift(
    services: DataFrame,
    trace: DataFrame,
    events: DataFrame,
    export: DataFrame,
    window: GuideWindow,
) -> DataFrame:
    """Find 'missing', 'obsolete', 'retimed' or 'retitled' airings in the window, per OTT service and partner.

    A partner's version of an airing comes from the latest processed file containing it. A processed purge discards
    all earlier files. Services for which the partner has never processed a file are excluded.
    """
    processed_files = sent_files(trace.where(IS_PROCESSED))
    files = with_group_aggregates(
        processed_files,
        _PARTNER_SERVICE_KEY,
        "max(if(purge_flag = 'Y', trace_id, NULL)) AS last_purge",
    )
    files = files.where("last_purge IS NULL OR trace_id >= last_purge").select(
        *_PARTNER_SERVICE_KEY, "trace_id"
    )
    delivered_events = lookup(
        events.where("broadcast_id IS NOT NULL"), files, "trace_id", "inner"
    )
    latest_events = first_per_group(
        delivered_events,
        [*_PARTNER_SERVICE_KEY, "broadcast_id"],
        ["trace_id DESC", "detail_id DESC"],
    )

    partner_services = lookup(
        services,
        processed_files.select(*_PARTNER_SERVICE_KEY).distinct(),
        "name_key",
        "inner",
    )
    join_keys = ["service_id", "partner", "broadcast_id"]

    def prepare_join_side(
        df: DataFrame, on: list[str], prefix: str, *extra_columns: str
    ) -> DataFrame:
        visible = lookup(
            filter_in_window(df, window).where(f"NOT {IS_DELETED}"),
            partner_services,
            on,
            "inner",
        )
        fields = (
            f"{column} AS {prefix}_{name}" for name, column in _COMPARED_FIELDS.items()
        )
        return visible.selectExpr(
            *join_keys, *extra_columns, *fields, f"true AS in_{prefix}"
        )

    partner_airings = prepare_join_side(
        GUIDE_DAY.added_to(latest_events), _PARTNER_SERVICE_KEY, "shown", "trace_id"
    )
    titles_match = " AND ".join(
        f"{tidy(f'shown_title_{lang}')} <=> {tidy(f'guide_title_{lang}')}"
        for lang in ("en", "vi")
    )
    drift_expr = f"""CASE WHEN in_shown IS NULL THEN 'missing'
                     WHEN in_guide IS NULL THEN 'obsolete'
                     WHEN NOT (shown_start <=> guide_start AND shown_end <=> guide_end) THEN 'retimed'
                     WHEN NOT ({titles_match}) THEN 'retitled' END"""
    joined = partner_airings.join(
        prepare_join_side(export, ["channel_id"], "guide"), join_keys, "full"
    )
    other_columns = f"* EXCEPT ({', '.join(join_keys)}, in_shown, in_guide)"
    return joined.selectExpr(*join_keys, f"{drift_expr} AS drift", other_columns).where(
        "drift IS NOT NULL"
    )
