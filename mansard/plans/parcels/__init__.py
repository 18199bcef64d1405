"""Links between land parcels: renumberings and shared deeds."""
