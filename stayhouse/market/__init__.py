"""Reports on competitor hotel prices."""
