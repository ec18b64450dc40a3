"""Data quality audits that quantify amounts the reports drop, double-count or misattribute."""
