"""Read-only reports, checks and shared operators over the shop tables."""
