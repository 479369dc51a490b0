WITH raw AS $export SELECT * FROM $typed
