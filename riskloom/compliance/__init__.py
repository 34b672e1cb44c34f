"""Financial crime: anti-money-laundering, sanctions, know-your-customer and suspicious activity reports."""
