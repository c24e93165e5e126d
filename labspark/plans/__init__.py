"""Jobs that read the back-office tables from a folder and run one view or workflow."""
