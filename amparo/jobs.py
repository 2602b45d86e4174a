"""Job registry, keyed by name. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from amparo.plans.estimates.sketches import (
    approx_active_devices,
    approx_amount_quantiles,
    approx_heavy_callers,
)
from amparo.plans.feed.pages import (
    count_incidents,
    feed_page,
    feed_page_with_total,
    incident_feed,
    paginate_feed,
    publish_feed_pages,
)
from amparo.plans.feed.refresh import refresh_feed
from amparo.plans.feed.requests import answer_feed_requests, incident_impressions
from amparo.plans.feed.search import search_feed
from amparo.plans.history.drift import feed_paging_drift
from amparo.plans.history.lifetimes import (
    daily_backlog,
    incident_history,
    incident_id_gaps,
)
from amparo.plans.history.replay import replay_feed_pages, replay_service
from amparo.plans.learning.amounts import suggest_amount
from amparo.plans.learning.related import related_incidents
from amparo.plans.learning.themes import incident_themes
from amparo.plans.learning.traffic import forecast_feed_traffic
from amparo.plans.learning.withdrawals import predict_withdrawal
from amparo.plans.matching.incidents import repeated_incidents, suggest_orphan_owners
from amparo.plans.matching.ongs import merge_duplicate_ongs, similar_ong_names
from amparo.plans.owners.logins import resolve_logins
from amparo.plans.owners.lookups import (
    lookup_incident_owner,
    lookup_ong_name,
    scan_incidents,
)
from amparo.plans.owners.profiles import (
    exclude_incidents,
    format_brl,
    profile_incidents,
    profile_report,
    publish_profiles,
)
from amparo.plans.quality.amounts import amount_outliers
from amparo.plans.quality.deliveries import log_delivery_audit
from amparo.plans.quality.extracts import (
    check_not_null,
    check_primary_key,
    coerce_value,
)
from amparo.plans.quality.stored import (
    check_email,
    check_foreign_key,
    check_lengths,
    strict_migration,
)
from amparo.plans.quality.submissions import audit_body_fields, screen_submissions
from amparo.plans.reports.engagement import (
    lost_submissions,
    onboarding_funnel,
    owner_retention,
)
from amparo.plans.reports.funding import (
    need_by_location,
    ong_funding_summary,
    top_incidents_per_state,
)
from amparo.plans.security.audits import (
    exposed_id_logins,
    forbidden_delete_audit,
    guessing_reach,
)
from amparo.plans.security.automation import delete_sweeps, find_crawlers
from amparo.plans.security.repairs import undo_hijacked_writes
from amparo.plans.security.rotation import rotate_ong_ids
from amparo.plans.security.suspicion import score_suspicious_ongs
from amparo.plans.transfer.archive import archive_request_logs
from amparo.plans.transfer.databases import sync_database
from amparo.plans.transfer.exports import (
    database_roundtrip,
    export_json,
    list_ongs,
    table_lifecycle,
)
from amparo.plans.transfer.extracts import (
    import_incidents,
    import_ongs,
    reconcile_extracts,
)
from amparo.plans.writes.batches import (
    apply_changes,
    create_incidents,
    delete_incidents,
    register_ongs,
)
from amparo.plans.writes.previews import (
    assign_incident_ids,
    assign_ong_ids,
    authorize_deletes,
    ingest_incidents_json,
    ingest_ongs_json,
)
from amparo.streaming.logins import stream_login_followups, stream_login_guessing
from amparo.streaming.registry import (
    stream_changes,
    stream_new_incidents,
    stream_owner_totals,
)
from amparo.streaming.traffic import stream_route_traffic, stream_visits

JOBS = {
    job.__name__: job
    for job in (
        incident_feed,
        feed_page,
        feed_page_with_total,
        paginate_feed,
        publish_feed_pages,
        count_incidents,
        refresh_feed,
        answer_feed_requests,
        incident_impressions,
        search_feed,
        resolve_logins,
        scan_incidents,
        lookup_ong_name,
        lookup_incident_owner,
        profile_incidents,
        publish_profiles,
        profile_report,
        format_brl,
        exclude_incidents,
        register_ongs,
        create_incidents,
        delete_incidents,
        apply_changes,
        ingest_ongs_json,
        ingest_incidents_json,
        assign_ong_ids,
        assign_incident_ids,
        authorize_deletes,
        list_ongs,
        export_json,
        database_roundtrip,
        table_lifecycle,
        import_ongs,
        import_incidents,
        reconcile_extracts,
        sync_database,
        archive_request_logs,
        amount_outliers,
        log_delivery_audit,
        check_not_null,
        check_primary_key,
        coerce_value,
        check_foreign_key,
        check_lengths,
        check_email,
        strict_migration,
        audit_body_fields,
        screen_submissions,
        repeated_incidents,
        suggest_orphan_owners,
        similar_ong_names,
        merge_duplicate_ongs,
        onboarding_funnel,
        owner_retention,
        lost_submissions,
        ong_funding_summary,
        need_by_location,
        top_incidents_per_state,
        incident_history,
        daily_backlog,
        incident_id_gaps,
        replay_service,
        replay_feed_pages,
        feed_paging_drift,
        forbidden_delete_audit,
        exposed_id_logins,
        guessing_reach,
        delete_sweeps,
        find_crawlers,
        rotate_ong_ids,
        undo_hijacked_writes,
        score_suspicious_ongs,
        approx_active_devices,
        approx_amount_quantiles,
        approx_heavy_callers,
        suggest_amount,
        related_incidents,
        incident_themes,
        forecast_feed_traffic,
        predict_withdrawal,
        stream_login_guessing,
        stream_login_followups,
        stream_changes,
        stream_owner_totals,
        stream_new_incidents,
        stream_route_traffic,
        stream_visits,
    )
}
