"""Reports on article progress and user activity in the editorial workflow."""
