"""Jobs that identify adopted users and the features that predict product adoption."""
