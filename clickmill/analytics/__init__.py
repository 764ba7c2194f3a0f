"""Data quality audits of the bronze layer and analytics on the silver layer."""
