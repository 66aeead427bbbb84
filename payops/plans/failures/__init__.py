"""Reports on payin failure causes and recovery."""
