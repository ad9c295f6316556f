"""Multi-step jobs: warehouse build, report model export and exception reporting."""
