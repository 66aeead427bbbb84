"""Reports on support tickets and appeals."""
