"""DataFrame operators: preparation, spatial counting, analytics, long format,
splitting, augmentation and scenario handling."""
