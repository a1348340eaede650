"""Reports on whether users act and read within their clearance and follow the approval rules."""
