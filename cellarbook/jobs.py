"""Job registry, grouped by subject area. Each job takes ``(spark, data_dir)`` plus options and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cellarbook.plans.crawl import coverage, links, product_pages, sessions
from cellarbook.plans.dashboard import charts, detail, requests, startup, summaries
from cellarbook.plans.documents import filing, receipts, wine_notes
from cellarbook.plans.exports import changes, dashboard, history, loading, report
from cellarbook.plans.models import attributes, forecast, recommendations, segments
from cellarbook.plans.orders import (
    archive,
    archive_run,
    extraction,
    lines,
    reconciliation,
    records,
    scrape,
)
from cellarbook.plans.purchases import (
    cleaning,
    distributions,
    members,
    price_index,
    products,
    quality,
    relations,
    summary,
    trends,
)
from cellarbook.streaming import crawl, documents, purchases

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, list[Job]] = {
    "Exports": [
        loading.export_load,
        loading.export_file_audit,
        report.export_report,
        history.export_history_merge,
        changes.export_changes,
        dashboard.export_dashboard,
    ],
    "Cleaning and data quality": [
        cleaning.purchase_clean_table,
        quality.purchase_column_profile,
        quality.cleaning_loss_report,
        quality.unmapped_region_codes,
    ],
    "Purchase reports": [
        summary.purchase_summary,
        summary.purchase_value_counts,
        summary.purchase_report_text,
        distributions.price_histogram,
        distributions.approx_price_quantiles,
        distributions.vintage_price_by_type,
        distributions.age_at_purchase_profile,
        trends.cumulative_spend,
        trends.monthly_pattern_by_type,
        trends.quarterly_spend_growth,
        price_index.like_for_like_price_index,
    ],
    "Members": [
        members.member_summary,
        members.member_top_regions,
        members.member_drink_readiness,
        trends.member_spend_timeline,
        distributions.member_price_histograms,
    ],
    "Products": [
        products.product_catalogue,
        products.top_products_by_type_year,
        products.approx_frequent_products,
        products.product_price_periods,
        relations.products_bought_together,
        relations.wine_families,
    ],
    "Dashboard": [
        startup.dashboard_startup,
        charts.dashboard_refresh,
        charts.dashboard_selection,
        detail.dashboard_detail_rows,
        detail.purchase_detail_page,
        startup.member_dashboard_startup,
        requests.member_request_totals,
        requests.member_request_charts,
        requests.member_request_pages,
        summaries.dashboard_cube,
        summaries.approx_view_reach,
        summaries.dashboard_preview_sample,
    ],
    "Crawl": [
        sessions.login_form_fields,
        sessions.login_outcomes,
        sessions.history_request_params,
        links.page_links,
        links.order_link_harvest,
        links.view_link_listing,
        links.history_link_counts,
        links.order_product_links,
        coverage.crawl_backlog,
        coverage.product_page_coverage,
        coverage.crawl_link_depth,
        product_pages.product_page_scrape,
    ],
    "Orders": [
        scrape.order_scrape,
        archive_run.order_archive_run,
        lines.order_line_scrape,
        extraction.order_header_fields,
        extraction.order_document_links,
        extraction.extraction_health,
        archive.order_page_pdf_archive,
        records.order_store_upsert,
        records.order_typed_values,
        records.order_json_export,
        reconciliation.order_purchase_reconciliation,
        reconciliation.order_products_missing,
    ],
    "Documents": [
        receipts.receipt_download_plan,
        wine_notes.wine_notes_download_plan,
        filing.order_document_filing,
        filing.download_leftovers,
        filing.download_folder_inventory,
    ],
    "Models": [
        attributes.type_from_name,
        attributes.price_estimate,
        attributes.drink_start_estimate,
        recommendations.member_recommendations,
        segments.member_taste_segments,
        forecast.monthly_spend_forecast,
    ],
    "Streams": [
        purchases.stream_export_ingest,
        purchases.stream_chart_totals,
        purchases.stream_member_cards,
        crawl.stream_order_store,
        crawl.stream_crawl_health,
        documents.stream_receipt_confirmation,
        documents.stream_document_filing,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}
