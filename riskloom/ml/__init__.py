"""Training, versioning and scoring of the models that the jobs use."""
