"""Credit domain logic: applicant features and default modelling settings."""
