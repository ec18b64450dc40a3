"""Registry of the jobs exposed by the CLI. Batch commands are named after their functions."""

from tallyhaul.intake import dispatch_extracts, payment_files
from tallyhaul.models import forecast, pricing, segments, stop_risk
from tallyhaul.plans import close
from tallyhaul.plans.audits import charges, integrity, repeats, trucks
from tallyhaul.plans.billing import (
    band_rates,
    current,
    dispatches,
    exceptions,
    invoices,
    mileage,
    restatement,
    revenue,
    subtotals,
)
from tallyhaul.plans.payments import (
    backlog,
    followup,
    history,
    ledger,
    loans,
    reconciliation,
    register,
    status,
    submission,
    validation,
    volume,
)
from tallyhaul.plans.settlements import contractors, expenses, lines
from tallyhaul.streaming.deliveries import ChargeJournal, ExceptionBoard, LiveSubtotals
from tallyhaul.streaming.ledger import OverdueAlerts, PostingConfirmations
from tallyhaul.streaming.payments import HoldList

BATCH_JOBS = (
    close.close_week,
    close.billing_weeks,
    # File ingestion
    payment_files.load_payment_files,
    dispatch_extracts.load_dispatch_extract,
    # Loan payments
    submission.payment_submission,
    submission.payment_submission_cents,
    submission.payment_batch_export,
    submission.submission_records,
    submission.classified_payments,
    submission.account_batches,
    register.payment_submission_incremental,
    followup.upload_acknowledgement_match,
    followup.sent_payment_corrections,
    validation.payment_validation,
    ledger.posted_payments,
    backlog.eligible_payments,
    backlog.ambiguous_payments,
    backlog.unambiguous_payments,
    backlog.pending_payments,
    backlog.payment_disposition,
    status.payment_status_merge,
    reconciliation.ledger_reconciliation,
    reconciliation.placeholder_posting_match,
    reconciliation.unposted_payment_aging,
    reconciliation.posting_lag_percentiles,
    history.account_running_totals,
    history.near_duplicate_payments,
    history.reversal_matching,
    loans.payment_rounding_drift,
    loans.unapplied_amounts,
    loans.unmapped_accounts,
    loans.account_link_groups,
    volume.approx_paying_accounts,
    volume.approx_heavy_accounts,
    # Contractor settlements
    expenses.contractor_expenses,
    expenses.contractor_expenses_backfill,
    expenses.settlement_month_close,
    lines.compensation_lines,
    lines.tablet_fee_lines,
    lines.insurance_lines,
    contractors.contractor_statements,
    contractors.contractor_deposit_balances,
    contractors.contractor_week_gaps,
    contractors.contractor_scorecard,
    # Client billing
    dispatches.issue_dispatch_billing,
    dispatches.dispatch_billing_backfill,
    dispatches.dispatch_mileage,
    dispatches.failed_stop_counts,
    dispatches.dock_delay_counts,
    current.dispatch_invoice_detail,
    current.dispatch_upsert,
    invoices.issue_location_invoice,
    invoices.location_invoice_backfill,
    invoices.invoice_totals,
    restatement.invoice_restatement,
    subtotals.delivery_subtotals,
    subtotals.dispatch_charge_totals,
    subtotals.stop_charge_totals,
    subtotals.guarantee_totals,
    subtotals.invoice_adjustments,
    subtotals.accessorial_matrix,
    revenue.revenue_rollup,
    revenue.invoice_completeness,
    revenue.location_revenue_trend,
    mileage.mileage_band_summary,
    band_rates.band_rate_billing,
    mileage.approx_mileage_quantiles,
    exceptions.failed_stop_rates,
    exceptions.dock_delay_summary,
    # Audits
    integrity.reference_integrity_audit,
    trucks.truck_key_collisions,
    trucks.truck_name_overbilling,
    charges.unbilled_charges,
    charges.cross_branch_charges,
    charges.duplicate_charges,
    charges.charge_outliers,
    repeats.repeated_dispatch_overbilling,
    repeats.multiplied_payments,
    repeats.repeated_withholdings,
    # Models
    stop_risk.failed_stop_risk_model,
    pricing.dispatch_price_model,
    segments.contractor_segments,
    forecast.location_revenue_forecast,
)

STREAMS = {
    "follow_confirmations": PostingConfirmations,
    "follow_overdue_payments": OverdueAlerts,
    "follow_hold_list": HoldList,
    "follow_subtotals": LiveSubtotals,
    "follow_exceptions": ExceptionBoard,
    "follow_charges": ChargeJournal,
}
