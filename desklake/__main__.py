from desklake.cli import main

raise SystemExit(main())
