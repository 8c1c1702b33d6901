from tickloom.cli import main

raise SystemExit(main())
