"""Daily security analytics: authentication, resource access, threats and user behaviour."""
