"""Scheduler entry points. Every job can be interrupted at any point and safely rerun."""
