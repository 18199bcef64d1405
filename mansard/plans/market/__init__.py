"""Price, volume and social housing reports by district, commune and region."""
