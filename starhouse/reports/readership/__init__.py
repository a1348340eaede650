"""Reports on who reads which articles, when and for how long."""
