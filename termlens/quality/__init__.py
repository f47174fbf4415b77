"""Data quality audits that detect problems the reports would otherwise mask."""
