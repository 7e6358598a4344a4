"""Read-only integrity checks that report violations in incoming and stored rows."""
