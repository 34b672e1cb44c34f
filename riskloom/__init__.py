"""Fraud, security, financial-crime and customer-experience pipelines for banking, built on Apache Spark."""
